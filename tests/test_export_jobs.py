"""Jobs that read export files or lines and give whole tables or reports."""

from __future__ import annotations

from coinframe.operators import aggregates, joins
from coinframe.plans import jobs
from coinframe.schema import EXPORT_COLUMNS
from coinframe.sources import export_lines
from tests.conftest import assert_rows_equal, duck


def test_report_over_exported_files_equals_report_over_the_table(spark, sf_small):
    from_files = jobs.generate_export_report(spark, sf_small).collect()
    assert_rows_equal(from_files, jobs.generate_and_report(spark, sf_small).collect())


def test_market_table_matches_duckdb(spark, sf_small):
    got = jobs.market_table_load(spark, sf_small)
    expected = duck(sf_small).execute(export_lines.MARKET_TABLE_SQL)
    assert got.columns == [column[0] for column in expected.description]
    assert_rows_equal(got.collect(), expected.fetchall())


def test_market_table_takes_the_first_good_line_whole(spark, scratch):
    # Made-up files: b repeats a, whose first line of record 1 is broken.
    rows = [
        ("a", 1, "record_id,crypto_type,price_usd"), ("a", 2, "1,Bad,n/a"), ("a", 3, "1,,2.5"), ("a", 4, ",Lost,1"),
        ("b", 1, "record_id,crypto_type,price_usd"), ("b", 2, "1,Later,3"), ("b", 3, "2,Other,4"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    loaded = export_lines.load_market_table(lines.unionByName(lines), scratch)
    kept = loaded.valid.select("file_name", "line_no", "record_id", "crypto_type", "price_usd").collect()
    assert_rows_equal(kept, [("a", 3, 1, None, 2.5), ("b", 3, 2, "Other", 4.0)])
    bad = loaded.quarantined.select("file_name", "line_no", "reason", "bad_column").collect()
    assert_rows_equal(bad, [("a", 2, "bad_value", "price_usd"), ("a", 4, "no_record_id", None)])


def test_mean_prices_survive_their_csv_files(spark, sf_small):
    for job, sql in (
        (jobs.csv_sink_single, aggregates.AVG_PRICE_BY_CRYPTO_SQL), (jobs.csv_sink_parts, aggregates.AVG_PRICE_BY_CRYPTO_RAW_SQL)
    ):
        assert_rows_equal(job(spark, sf_small).collect(), duck(sf_small).execute(sql).fetchall())


def test_exported_table_equals_the_enriched_records(spark, sf_small):
    expected = duck(sf_small).execute(f"SELECT {', '.join(EXPORT_COLUMNS)} FROM ({joins.ENRICHED_RECORDS_SQL})")
    assert_rows_equal(jobs.csv_export_dataset(spark, sf_small).collect(), expected.fetchall())


def test_generated_export_equals_the_generated_table(spark, sf_small):
    exported = jobs.generate_market_export(spark, sf_small)
    generated = jobs.gen_market_dataset(spark, sf_small).select(*exported.columns)
    assert_rows_equal(exported.collect(), generated.collect())
