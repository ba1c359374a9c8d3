from datetime import date

import pytest
from pyspark.sql.functions import expr, lit

from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import MATCH_LINE, make_match
from tramline.plans.ingestion import LineLoader
from tramline.sources import schemas
from tramline.sources.readers import SchemaError, conform_to_schema, read_source
from tramline.sources.scratch import materialize, get_scratch_root


def test_schema_error_lists_missing_columns(spark):
    with pytest.raises(
        SchemaError, match="the feed lacks the column.s. minutes, w_ace"
    ):
        conform_to_schema(
            samples.raw_matches(spark).drop("w_ace", "minutes"),
            schemas.MATCHES,
            "the feed",
        )


def test_conform_to_schema_ignores_column_case_and_casts_types(spark):
    raw_df = samples.raw_matches(spark, make_match())
    source_df = raw_df.withColumnRenamed("w_1stin", "w_1stIn").withColumns(
        {"draw_size": lit("32.0"), "minutes": lit(95), "notes": lit("dropped")}
    )
    assert_same_rows(conform_to_schema(source_df, schemas.MATCHES), raw_df)


@pytest.mark.parametrize(
    "value",
    [
        "20200106",
        "20200106D",
        "'20200106'",
        "'2020-01-06'",
        "TIMESTAMP_NTZ '2020-01-06 10:30'",
    ],
)
def test_parses_multiple_date_formats(spark, value):
    source_df = samples.raw_matches(spark, make_match()).withColumn(
        "tourney_date", expr(value)
    )
    assert conform_to_schema(source_df, schemas.MATCHES).first().tourney_date == date(
        2020, 1, 6
    )


@pytest.mark.parametrize("source_format", ["orc", "json", "csv"])
def test_non_parquet_formats_round_trip(spark, tmp_path, source_format):
    raw_df = samples.raw_matches(
        spark, make_match(1, tourney_name='A, "B"'), make_match(2, minutes=None)
    )
    raw_df.write.save(
        str(tmp_path / "feed"), format=source_format, header=True, escape='"'
    )
    assert_same_rows(
        read_source(spark, str(tmp_path / "feed"), schemas.MATCHES, source_format),
        raw_df,
    )


def test_reads_source_from_catalog_table(spark):
    raw_df = samples.raw_matches(spark, make_match())
    raw_df.createOrReplaceTempView("catalogued_feed")
    assert_same_rows(
        read_source(spark, "catalogued_feed", schemas.MATCHES, "table"), raw_df
    )


def test_materialize_writes_to_scratch_root(spark):
    scratch_root = get_scratch_root(spark).removeprefix("file:")
    assert all(
        scratch_root in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_line_loader_is_idempotent_and_quarantines_malformed_lines(spark, tmp_path):
    # Synthetic lines; the second is deliberately truncated.
    lines_by_id = {
        1: MATCH_LINE,
        2: MATCH_LINE[:40],
        3: MATCH_LINE.replace("Hard", "Clay"),
    }

    def make_lines_df(*ids):
        return samples.make_dataframe(
            spark, schemas.MATCH_LINES, [(i, "a.csv", i, lines_by_id[i]) for i in ids]
        )

    loader = LineLoader(spark, str(tmp_path))
    loader.load(make_lines_df(1, 1, 2))
    loader.load(make_lines_df(1, 2, 3))
    versions = loader.matches.version, loader.quarantine.version
    loader.load(make_lines_df(1, 2, 3))

    assert (loader.matches.version, loader.quarantine.version) == versions
    expected_df = samples.raw_matches(
        spark, make_match(1), make_match(3, surface="Clay")
    )
    assert loader.matches.read().dtypes == expected_df.dtypes
    assert_same_rows(
        loader.matches.read().drop("loaded_at"), expected_df.drop("loaded_at")
    )
    assert loader.quarantine.read().collect() == [
        (2, "a.csv", 2, lines_by_id[2], "bad_shape")
    ]
