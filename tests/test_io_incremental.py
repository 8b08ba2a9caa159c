"""CSV round trips, keyed merges, resumable extracts and streaming restarts."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from leadlab.plans.incremental import load_new_rows, loaded_rows, merge_latest, read_target
from leadlab.plans.leads import decoded_extract
from leadlab.sources.jdbc import jdbc_options
from leadlab.sources.sqlfile import sql_file_query
from leadlab.sources.tables import read_audit, read_state
from leadlab.sources.versions import read_batches
from leadlab.streaming.ingest import (
    read_daily_counts, read_lead_sink, start_daily_counts, start_lead_ingest, table_stream_source,
)


def test_sql_file_binds_parameters(spark, tmp_path):
    f = tmp_path / "q.sql"
    f.write_text("SELECT id FROM t WHERE name = :name;\n")
    t = spark.createDataFrame([(1, "a'b"), (2, "c")], "id long, name string")
    assert [r.id for r in sql_file_query(spark, f, {"t": t}, {"name": "a'b"}).collect()] == [1]


def test_jdbc_options_partitioned():
    opts = jdbc_options("jdbc:x", "SELECT 1", partition_column="audit_id", lower=0, upper=100, num_partitions=4)
    assert opts["dbtable"] == "(SELECT 1) q" and opts["numPartitions"] == "4" and "query" not in opts


def test_merge_latest_is_idempotent(spark, tmp_path):
    target = str(tmp_path / "t")
    schema = "audit_id long, storageId long, modifiedDate string"
    b1 = spark.createDataFrame([(1, 10, "2021-01-01"), (2, 20, "2021-01-01"), (9, None, "2021-01-09")], schema)
    b2 = spark.createDataFrame([(3, 10, "2021-01-02"), (4, 20, "2021-01-01")], schema)
    for batch in [b2, b1, b2, b1]:
        merge_latest(spark, target, batch)
    got = sorted(tuple(r) for r in read_target(spark, target).select("storageId", "audit_id").collect())
    assert got == [(10, 3), (20, 4)]


def test_resumable_extract_loads_each_row_once(spark, sf0001, tmp_path):
    audit, state = read_audit(spark, sf0001), read_state(spark, sf0001)
    ids = sorted(r.audit_id for r in audit.select("audit_id").collect())
    cut = ids[len(ids) // 2]
    target = str(tmp_path / "inc")
    load_new_rows(spark, audit.where(F.col("audit_id") <= cut), state, target, commit=False)
    load_new_rows(spark, audit.where(F.col("audit_id") <= cut), state, target)
    load_new_rows(spark, audit, state, target, commit=False)
    load_new_rows(spark, audit, state, target)
    assert load_new_rows(spark, audit, state, target) is None
    from leadlab.plans.audit import extract_leads
    expected = sorted(r.audit_id for r in extract_leads(audit, state).collect())
    assert sorted(r.audit_id for r in loaded_rows(spark, target).collect()) == expected


def _split_source(src: str, dest: Path, parts: int) -> list[Path]:
    """Split one Parquet table into files of consecutive audit_id ranges."""
    table = pq.read_table(src).sort_by("audit_id")
    n = table.num_rows
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        f = dest / f"part-{i}.parquet"
        pq.write_table(chunk, f)
        files.append(f)
    return files


def test_stream_ingest_restarts_without_loss_or_duplicates(spark, sf0001, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split_source(f"{sf0001}/process_audit.parquet", staged, 3)
    source = tmp_path / "source"
    source.mkdir()
    state = read_state(spark, sf0001)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    shutil.copy(files[0], source / files[0].name)
    start_lead_ingest(spark, str(source), state, sink, ckpt).awaitTermination()
    first = read_lead_sink(spark, sink).count()
    for f in files[1:]:
        shutil.copy(f, source / f.name)
    start_lead_ingest(spark, str(source), state, sink, ckpt).awaitTermination()
    start_lead_ingest(spark, str(source), state, sink, ckpt).awaitTermination()
    rows = read_lead_sink(spark, sink)
    from leadlab.plans.leads import leads_of
    expected = {r.audit_id for r in leads_of(spark, sf0001).collect()}
    got = [r.audit_id for r in rows.collect()]
    assert 0 < first < len(got)
    assert len(got) == len(set(got)) and set(got) == expected
    assert not any("emailAddress" in r.fields or "firstName" in r.fields for r in rows.collect())


def test_stream_ingest_caches_no_raw_payloads(spark, sf0001, tmp_path, monkeypatch):
    cached, persist = [], type(spark.range(0)).persist
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df, *level: cached.append(df.columns) or persist(df, *level))
    source, glob = table_stream_source(spark, sf0001)
    start_lead_ingest(spark, source, read_state(spark, sf0001), str(tmp_path / "sink"), str(tmp_path / "ckpt"), glob=glob).awaitTermination()
    assert cached and not any({"data1", "step1"} & set(columns) for columns in cached)
    bad = read_batches(spark, str(tmp_path / "sink" / "quarantine"), "audit_id bigint, reason string")
    expected = decoded_extract(read_audit(spark, sf0001), read_state(spark, sf0001)).where("payload_error is not null")
    assert sorted((r.audit_id, r.reason) for r in bad.collect()) == sorted((r.audit_id, r.payload_error) for r in expected.collect())


def test_stream_daily_counts_restart_without_double_counting(spark, sf0001, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split_source(f"{sf0001}/process_audit.parquet", staged, 2)
    source = tmp_path / "source"
    source.mkdir()
    state = read_state(spark, sf0001)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    shutil.copy(files[0], source / files[0].name)
    start_daily_counts(spark, str(source), state, sink, ckpt).awaitTermination()
    shutil.copy(files[1], source / files[1].name)
    start_daily_counts(spark, str(source), state, sink, ckpt).awaitTermination()
    start_daily_counts(spark, str(source), state, sink, ckpt).awaitTermination()
    got = {(r.day, r.utm_campaign_8): r.leads for r in read_daily_counts(spark, sink).collect()}
    from leadlab.plans.leads import leads_of
    leads = leads_of(spark, sf0001).where(
        F.col("utm_campaign_8").isNotNull() & ~F.col("utm_campaign_8").isin("Agent", "placeholder", ""))
    expected = {(r.day, r.utm_campaign_8): r.n for r in leads.groupBy(
        F.to_date("createDate").alias("day"), "utm_campaign_8").agg(F.count("*").alias("n")).collect()}
    assert got == expected


def test_scheduled_runs_are_idempotent(spark, sf0001, tmp_path):
    from leadlab.plans.incremental import incremental_lead_extract, upsert_lead_table

    target = str(tmp_path / "extract")
    first = sorted(r.audit_id for r in incremental_lead_extract(spark, sf0001, target).collect())
    again = sorted(r.audit_id for r in incremental_lead_extract(spark, sf0001, target).collect())
    assert first == again and len(first) == len(set(first)) > 0
    upsert = str(tmp_path / "upsert")
    a = sorted(tuple(r.asDict().items()) for r in upsert_lead_table(spark, sf0001, upsert).drop("fields").collect())
    b = sorted(tuple(r.asDict().items()) for r in upsert_lead_table(spark, sf0001, upsert).drop("fields").collect())
    assert a == b


def test_release_scratch_removes_only_what_jobs_made(spark, sf0001, tmp_path):
    from pathlib import Path as P

    from leadlab.plans.leads import build_lead_table
    from leadlab.session import release_scratch, scratch_path

    keep = tmp_path / "keep"
    keep.mkdir()
    path = scratch_path(spark, "probe")
    spark.range(3).write.parquet(path)
    assert build_lead_table(spark, sf0001).count() > 0
    assert release_scratch(spark) >= 2
    assert not P(path.replace("file:", "")).exists() and keep.exists()


def test_existing_output_folders_are_never_replaced(spark, sf0001, tmp_path):
    from leadlab.__main__ import main

    precious = tmp_path / "mine" / "notes.txt"
    precious.parent.mkdir()
    precious.write_text("keep me")
    for form in ("parquet", "csv"):
        with pytest.raises(AnalysisException):
            main(["campaign_lead_counts", sf0001, str(precious.parent), "--format", form])
    assert precious.read_text() == "keep me"


def test_a_replayed_batch_counts_once_and_a_partial_one_never(spark, tmp_path):
    from leadlab.sources.versions import read_batches, write_batch

    sink, rows = str(tmp_path / "sink"), spark.range(3)
    assert read_batches(spark, sink, "id bigint").count() == 0
    rows.write.parquet(f"{sink}/batch_id=0/attempt=1")
    (tmp_path / "sink/batch_id=0/attempt=1/_SUCCESS").unlink()
    for batch_id in (0, 1, 0, 1):
        write_batch(rows, sink, batch_id)
    found = read_batches(spark, sink, "id bigint")
    assert found.columns == ["id", "batch_id"]
    assert sorted(map(tuple, found.collect())) == [(i, b) for i in range(3) for b in range(2)]
