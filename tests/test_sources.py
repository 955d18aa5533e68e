"""Readers and schema conformance."""

from lendlake.operators import catalog, imports, quality
from lendlake.sources.tables import conform_schema

from builders import D, library, rows


def test_conform_schema_adds_defaults_and_casts(spark):
    old = spark.createDataFrame([("7", "Ann", "2020-01-02", "x"), ("bad", "Bo", " ", None)],
                                "member_id STRING, name STRING, registration_date STRING, "
                                "extra STRING")
    got = rows(conform_schema(old, "members"), ["name"])
    assert got[0]["member_id"] == 7 and got[0]["registration_date"] == D("2020-01-02")
    assert got[0]["membership_tier"] == 1 and got[0]["status"] == "active"
    assert got[1]["member_id"] is None and got[1]["registration_date"] is None
    assert "extra" not in got[0]


def test_read_books_csv_numbers_lines_and_feeds_import(spark, tmp_path):
    path = tmp_path / "upload.csv"
    # A made-up upload with a repeated ISBN and a bad year.
    path.write_text("isbn,title,author,genre,publication_year\n"
                    "111,First,A,Poetry,1999\n"
                    "222,\"Second, with comma\",B,,n.d.\n"
                    "111,Again,C,,2001\n")
    lines = imports.read_books_csv(spark, str(path), batch_id=5)
    got = rows(lines, ["line_no"])
    assert [(r["line_no"], r["isbn"]) for r in got] == [(2, "111"), (3, "222"), (4, "111")]
    lib = library(spark).replace(book_imports=lines)
    out = {r["line_no"]: r["reason"] for r in rows(imports.import_book_batches(lib))}
    assert out == {2: None, 3: "bad_year", 4: "duplicate_in_run"}


def test_books_csv_as_spreadsheets_write_it(spark, tmp_path):
    """Doubled quotes, commas and line breaks inside fields don't shift the others."""
    titles = ['The ""Big"", Bad Wolf', 'Two\nlines, ""quoted""', '""Start""']
    path = tmp_path / "upload.csv"
    path.write_text("isbn,title,author,genre,publication_year\n" + "".join(
        f'{k},"{t}","Doe, J.",Poetry,1999\n' for k, t in enumerate(titles)))
    got = rows(imports.read_books_csv(spark, str(path), batch_id=5), ["line_no"])
    assert [(r["title"], r["author"], r["publication_year"]) for r in got] == [
        (t.replace('""', '"'), "Doe, J.", "1999") for t in titles]


def test_popular_books_of_a_small_library(spark):
    """Books that nobody borrowed fill the list."""
    lib = library(spark, books=[{"isbn": i, "title": i, "author": "a"} for i in "abc"],
                  loans=[{"loan_id": 1, "book_id": "b", "member_id": 1}],
                  book_reviews=[{"review_id": 1, "book_id": "c", "member_id": 1, "rating": 4}])
    assert [(r["isbn"], r["loan_count"]) for r in rows(catalog.popular_books(lib), ["rank"])] == [
        ("b", 1), ("c", 0), ("a", 0)]


def test_reference_listings_and_setting_lookup(spark):
    lib = library(spark)
    seeded = quality.seed_defaults(lib)
    lib = lib.replace(**seeded)
    names = [r["category_name"] for r in rows(catalog.list_categories(lib))]
    assert names == sorted(names) and len(names) == 12
    assert rows(catalog.setting_value(lib, "max_renewals"))[0]["setting_value"] == "2"
    assert rows(catalog.setting_value(lib, "missing"))[0]["setting_value"] is None
    assert [r["tier_id"] for r in rows(seeded["member_tiers"], ["tier_id"])] == [1, 2, 3]
    again = quality.seed_defaults(lib)
    assert again["member_tiers"].count() == 3 and again["system_settings"].count() == 8
