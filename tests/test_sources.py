from stayscope.sources.exports import import_site_exports
from stayscope.sources.tables import REVIEW_CSV_HEADERS, read_csv


def test_review_csv_dialect(spark, tmp_path):
    # A made-up scraped review export: byte-order mark, spaced headers, a quoted
    # body with a line break and doubled quotes, and an 'NA' that must stay text.
    path = tmp_path / "reviews.csv"
    header = ",".join(["review_id"] + list(REVIEW_CSV_HEADERS) + ["crawled_at"])
    body = '"Phòng đẹp\nnhân viên ""rất"" tốt"'
    row = ",".join(["7", "42", "An", "NA", "Couple", "Double", "\"8,5\"", "Rất tốt", "Tốt", body,
                    "1 tháng 2 2024", "2024-03-01 10:00:00"])
    path.write_text("﻿" + header + "\n" + row + "\n", encoding="utf-8")
    df = read_csv(spark, str(path), "hotel_comments", REVIEW_CSV_HEADERS)
    rows = df.collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.review_id == 7 and r.hotel_id == 42
    assert r.nationality == "NA"
    assert r.body == 'Phòng đẹp\nnhân viên "rất" tốt'
    assert r.score == "8,5"
    assert dict(df.dtypes)["score"] == "string"


def test_catalogue_csv_keeps_scores_as_text(spark, tmp_path):
    # Made-up catalogue export with an empty field and a decimal comma.
    path = tmp_path / "hotels.csv"
    cols = ["hotel_id", "hotel_name", "hotel_rank", "hotel_address", "description", "total_score",
            "location", "cleanliness", "service", "facilities", "value_for_money",
            "comfort_and_room_quality", "comments_count"]
    path.write_text(",".join(cols) + "\n" + '1,A,"4,5 sao",addr,,"8,5",x,,,,,,12\n', encoding="utf-8")
    r = read_csv(spark, str(path), "hotel_info").first()
    assert r.total_score == "8,5" and r.hotel_rank == "4,5 sao" and r.description is None
    assert r.comments_count == 12


def test_import_of_exports_with_the_sites_headers(spark, tmp_path):
    # Made-up exports: two equal reviews, one of an unknown hotel, and a stop word with a blank at its end.
    hotels, reviews, words = tmp_path / "hotels.csv", tmp_path / "reviews.csv", tmp_path / "words.txt"
    hotels.write_text("Hotel_ID,Hotel_Name,Hotel_Rank,Hotel_Address,Hotel_Description,Total_Score,Location,Cleanliness,Service,"
                      "Facilities,Value_for_money,Comfort_and_room_quality,comments_count\n"
                      '1,Sen,4 sao,Huế,"Gần sông, yên tĩnh","8,5",,,,,,,12\n', encoding="utf-8")
    row = '1,An,,Couple,,"8,0",Rất tốt, Tốt ,"a\n""b""",1 tháng 2 2024\n'
    reviews.write_text("\ufeff" + ",".join(REVIEW_CSV_HEADERS) + "\n" + row + row + row.replace("1,An", "9,An"), encoding="utf-8")
    words.write_text("và\ncó_thể \n", encoding="utf-8")
    out = str(tmp_path / "tables")
    found = import_site_exports(spark, str(hotels), str(reviews), str(words), out).collect()
    assert len({r.review_key for r in found}) == 3
    assert sorted((r.hotel_id, r.hotel_name) for r in found if r.hotel_name) == [(1, "Sen"), (1, "Sen")]
    assert {(r.title, r.body, r.nationality, r.score) for r in found} == {(" Tốt ", 'a\n"b"', None, "8,0")}
    hotel = spark.read.parquet(out + "/hotel_info.parquet").first()
    assert (hotel.description, hotel.total_score, hotel.comments_count) == ("Gần sông, yên tĩnh", "8,5", 12)
    assert {r.word for r in spark.read.parquet(out + "/stopwords.parquet").collect()} == {"và", "có_thể "}
