"""Tests for the Parquet compression of stored tables."""

from lapwright.sources.tables import write_table


def test_default_codec_compresses_better_than_snappy_and_session_can_override_it(
    spark, settings, tmp_path
):
    times_df = spark.range(0, 50_000, 1, 1).selectExpr(
        "(270000 + pmod(hash(id), 90000)) / 3000 AS rolling_mean_3"
    )

    def write_and_measure_bytes(name):
        assert write_table(times_df, str(tmp_path / name)).exceptAll(times_df).isEmpty()
        return sum(
            part_file.stat().st_size
            for part_file in (tmp_path / name).rglob("*.parquet")
        )

    default_bytes = write_and_measure_bytes("default")
    settings({"spark.sql.parquet.compression.codec": "snappy"})
    assert default_bytes < 0.8 * write_and_measure_bytes("chosen")
