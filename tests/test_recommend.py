import numpy as np
import pytest
from pyspark.sql import functions as F

from stayscope.operators import recommend
from stayscope.operators.factors import best_items
from stayscope.plans import recommend as jobs
from stayscope.plans.inputs import Inputs
from stayscope.plans.reviews import valid_hotel_reviews
from stayscope.session import materialize
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("job,sql", [(jobs.assign_ids, jobs.ASSIGN_IDS_SQL),
                                     (jobs.build_ratings, jobs.BUILD_RATINGS_SQL),
                                     (jobs.new_guest_recommendations, jobs.NEW_GUEST_RECOMMENDATIONS_SQL)],
                         ids=["assign_ids", "build_ratings", "new_guest_recommendations"])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_ratings_match_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base, sql))


def test_ids_and_split_do_not_depend_on_partitioning(spark, sf01):
    valid = valid_hotel_reviews(Inputs(spark, sf01))
    one = recommend.id_maps(valid.repartition(1))[0].toPandas().sort_values("pseudo_user_id")
    many = recommend.id_maps(valid.repartition(13))[0].toPandas().sort_values("pseudo_user_id")
    assert one["user_id"].tolist() == many["user_id"].tolist() == list(range(len(one)))
    rated = jobs.build_ratings(spark, sf01)
    a = recommend.split(rated.repartition(1)).toPandas().set_index("review_id")["split"].sort_index()
    b = recommend.split(rated.repartition(8)).toPandas().set_index("review_id")["split"].sort_index()
    assert a.equals(b)
    assert len(a) == rated.count()
    assert 0.17 <= (a == "test").mean() <= 0.23


def test_predictions_are_factor_dot_products(spark, sf01):
    rm = recommend.RatingModel(valid_hotel_reviews(Inputs(spark, sf01)))
    model = rm.model
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    assert all(len(v) == recommend.RANK for v in users.values())
    pred = recommend.predict(model, rm.test).toPandas()
    test_rows = rm.test.toPandas()
    trained_u = set(rm.train.select("user_id").distinct().toPandas()["user_id"])
    trained_h = set(rm.train.select("hotel_idx").distinct().toPandas()["hotel_idx"])
    expected = test_rows[test_rows.user_id.isin(trained_u) & test_rows.hotel_idx.isin(trained_h)]
    assert sorted(pred.review_id) == sorted(expected.review_id)
    for r in pred.itertuples():
        assert abs(float(users[r.user_id] @ items[r.hotel_idx]) - r.prediction) < 1e-4


def test_clamp_bounds(spark):
    df = spark.createDataFrame([(-0.5,), (7.2,), (10.4,), (None,)], "p double")
    got = [r[0] for r in df.select(recommend.clamp(F.col("p"))).collect()]
    assert got[:3] == [0.0, 7.2, 10.0] and got[3] is None


def test_holdout_counts_add_up(spark, sf01):
    row = jobs.evaluate_holdout(spark, sf01).first()
    ratings = jobs.build_ratings(spark, sf01).count()
    assert row.train_rows + row.test_rows == ratings
    assert 0 < row.predicted_rows <= row.test_rows
    assert row.rmse is not None and row.rmse >= 0


def test_requests_follow_their_k(spark, sf01):
    recs = jobs.recommend_for_users(spark, sf01).toPandas()
    requests = Inputs(spark, sf01).raw("rec_requests").toPandas()
    rm = recommend.RatingModel(valid_hotel_reviews(Inputs(spark, sf01)))
    trained = set(rm.trained_users().toPandas().pseudo_user_id)
    n_hotels = rm.train.select("hotel_idx").distinct().count()
    for q in requests.itertuples():
        k = 5 if q.top_k != q.top_k or q.top_k is None else int(q.top_k)
        mine = recs[recs.request_id == q.request_id].sort_values("rank")
        if q.user_key not in trained or k < 1:
            assert mine.empty
        else:
            assert mine["rank"].tolist() == list(range(1, min(k, n_hotels) + 1))
            assert mine.rating.tolist() == sorted(mine.rating.tolist(), reverse=True)


def test_lists_hold_the_best_hotels_under_their_own_names(spark, sf01, monkeypatch):
    """Both published lists against products of the factors of one fitted model."""
    inputs = Inputs(spark, sf01)
    rm = recommend.RatingModel(valid_hotel_reviews(inputs))
    monkeypatch.setattr(jobs, "rating_model", lambda spark, base: (inputs, rm))
    names = {row.user_id: row.pseudo_user_id for row in rm.users.collect()}
    places = {row.hotel_idx: row.hotel_id for row in rm.hotels.collect()}
    hotels = {places[row.id]: np.array(row.features) for row in rm.model.itemFactors.collect()}
    scores = {names[row.id]: {hotel: float(np.dot(row.features, vector)) for hotel, vector in hotels.items()}
              for row in rm.model.userFactors.collect()}

    def is_best(listed, user, k):
        listed = listed.sort_values("rank")
        got, want = [scores[user][hotel] for hotel in listed.hotel_id], sorted(scores[user].values(), reverse=True)[:k]
        return (listed["rank"].tolist() == [*range(1, len(want) + 1)] and np.allclose(got, want, atol=1e-5)
                and np.allclose(listed.rating, got, atol=0.0501) and listed.hotel_id.is_unique)

    everyone = jobs.recommend_all_users(spark, sf01).toPandas()
    assert set(everyone.pseudo_user_id) == set(scores)
    assert all(is_best(listed, user, 5) for user, listed in everyone.groupby("pseudo_user_id"))

    published = jobs.user_recommendations(spark, sf01).toPandas()
    requests = {row.request_id: row for row in inputs.raw("rec_requests").collect()}
    answered = {number for number, row in requests.items() if row.user_key in scores and (row.top_k is None or row.top_k > 0)}
    assert set(published.request_id) == answered and answered
    for number, listed in published.groupby("request_id"):
        assert is_best(listed, requests[number].user_key, requests[number].top_k or 5)
    catalogue = {row.hotel_id: row for row in inputs.raw("hotel_info").collect()}
    for row in published.itertuples():
        assert (row.hotel_name, row.hotel_address) == (catalogue[row.hotel_id].hotel_name, catalogue[row.hotel_id].hotel_address)


def plain_ranking(users: dict, items: dict, k: int) -> dict:
    """Order all items for each user by score, then id."""
    found = {}
    for user, vector in users.items():
        scores = {item: np.float32(sum(float(a) * float(b) for a, b in zip(vector, other))) for item, other in items.items()}
        found[user] = sorted(items, key=lambda item: (-scores[item], item))[:k]
    return found


@pytest.mark.parametrize("item_block", [100_000, 7])
def test_best_items_in_a_total_order(spark, item_block):
    draw = np.random.default_rng(6)
    users = {i: draw.normal(size=4).astype(np.float32) for i in range(40)} | {90: np.zeros(4, np.float32)}
    items = {i: draw.normal(size=4).astype(np.float32) for i in range(30)}
    items |= {i: items[i % 5] * (1 if i % 2 else 2) for i in range(30, 60)}  # many equal vectors

    def table(vectors):
        return spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "id int, features array<float>").repartition(4)

    for k in (1, 5, 100):
        got = {}
        for row in sorted(best_items(table(users), table(items), k, item_block).collect(), key=lambda row: row["rank"]):
            got.setdefault(row.id, []).append(row.item)
        assert got == plain_ranking(users, items, k)
    assert best_items(table(users), table(items), 0).count() == best_items(table(users), table(items).limit(0), 3).count() == 0


def reviews_of(spark, rows):
    """Made-up ratings: (guest, hotel, score)."""
    return spark.createDataFrame([(i, user, hotel, score) for i, (user, hotel, score) in enumerate(rows)],
                                 "review_id long, pseudo_user_id string, hotel_id long, score string")


def test_equal_hotels_rank_by_id(spark):
    rows = [(f"guest {user}", hotel, "8,0") for user in range(6) for hotel in range(8)]
    model = recommend.RatingModel(reviews_of(spark, rows))
    # Every guest rated every hotel alike; with all ratings in the fit, all hotels are equal.
    model.train = model.ratings
    lists = model.recommend_all(5).toPandas().sort_values("rank").groupby("pseudo_user_id")["hotel_id"].agg(list)
    assert len(lists) == 6 and all(hotels == [0, 1, 2, 3, 4] for hotels in lists)


def test_no_ratings(spark):
    model = recommend.RatingModel(reviews_of(spark, []))
    assert recommend.predict(model.model, model.test).count() == model.recommend_all(5).count() == 0
    errors = recommend.compare_settings(model.split).collect()
    assert len(errors) == 10 and all(row.test_rmse is None and row.scored_rows == 0 for row in errors)
    assert [row.setting for row in errors if row.selected] == ["5/1.0"]


def test_settings_are_compared_on_the_same_ratings(spark, sf01):
    rated = materialize(jobs.split_ratings(spark, sf01).join(jobs.build_ratings(spark, sf01), "review_id"))
    rows = {row.setting: row for row in recommend.compare_settings(rated).collect()}
    frame = rated.toPandas()
    train, test = frame[frame.split == "train"], frame[frame.split == "test"]
    judged = test[test.user_id.isin(train.user_id) & test.hotel_idx.isin(train.hotel_idx)]
    error = judged.hotel_idx.map(train.groupby("hotel_idx").rating.mean()) - judged.rating
    assert len(rows) == 10 and {row.scored_rows for row in rows.values()} == {len(judged)}
    assert abs(rows["hotel_mean"].test_rmse - np.sqrt((error ** 2).mean())) < 1e-5 and rows["hotel_mean"]["rank"] is None
    models = [row for row in rows.values() if row["rank"]]
    assert [row for row in models if row.selected] == [min(models, key=lambda row: (row.validation_rmse, row["rank"], -row.regularisation))]
