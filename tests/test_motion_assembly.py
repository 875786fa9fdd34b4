"""Tests for assembling a directory tree of many small sensor files."""

from __future__ import annotations

from sensorloom.plans.motion import etl
from sensorloom.sources.schemas import SENSORS, TABLES, to_ddl


def test_each_sensor_file_is_read_once(spark, tmp_path, monkeypatch):
    (tmp_path / "files" / "sit_5").mkdir(parents=True)
    for subject in range(20):
        lines = [
            ",".join(["", *SENSORS]),
            *(f"{index}{',0.5' * 12}" for index in (0, 4, 4, 40_000)),
        ]
        (tmp_path / "files" / "sit_5" / f"sub_{subject}.csv").write_text(
            "\n".join(lines)
        )
    spark.createDataFrame([], to_ddl(TABLES["subjects"])).write.parquet(
        str(tmp_path / "subjects")
    )
    df = etl.read_sensor_files(spark, str(tmp_path / "files"))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        etl, "read_sensor_files", lambda *_: df.mapInArrow(count_rows, df.schema)
    )
    assembled_df = etl.assemble_sensor_files(
        spark, *(str(tmp_path / name) for name in ("files", "subjects", "output"))
    )
    actual = sorted((row.subject_id, row.tick_num) for row in assembled_df.collect())
    assert actual == [(subject, tick) for subject in range(20) for tick in range(3)]
    assert rows_read.value == 80
