import datetime as dt
import os

import pytest

from riskweave import schemas
from riskweave.operators import customers as cust
from riskweave.operators import scoring as sc
from riskweave.operators.ingest import latest_per_key
from riskweave.plans import streams
from riskweave.streaming import jobs
from riskweave.streaming.batches import latest_rows, write_batch
from tests.helpers import rows_of, ts, txns_df


def payments(spark, start, count):
    rows = []
    for i in range(start, start + count):
        rows.append(dict(TransactionId=i % 37, CustomerId=None if i % 11 == 0 else i % 5,
                         TransactionStartTime=ts(2025, 1 + i % 6, 1 + i % 27, i % 24),
                         Amount=float("nan") if i % 13 == 0 else float(i * 10 - 300),
                         ReceivedAt=ts(2025, 7, 1) + dt.timedelta(minutes=(i * 7919) % 1000)))
    return txns_df(spark, rows)


def write_parts(df, folder, first_part, parts):
    for k, piece in enumerate(df.randomSplit([1.0] * parts, seed=1)):
        piece.coalesce(1).write.parquet(os.path.join(folder, f"_tmp{first_part + k}"))
        # Move the part file up so the stream sees one file per micro-batch.
        src = os.path.join(folder, f"_tmp{first_part + k}")
        name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.rename(os.path.join(src, name), os.path.join(folder, f"part-{first_part + k:03d}.parquet"))


def test_aggregates_and_rfm_survive_restart(spark, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    first, second = payments(spark, 0, 300), payments(spark, 300, 200)
    write_parts(first, source, 0, 3)
    out, ck = os.path.join(scratch, "agg"), os.path.join(scratch, "agg_ck")
    rfm_out, rfm_ck = os.path.join(scratch, "rfm"), os.path.join(scratch, "rfm_ck")
    snap = dt.date(2025, 7, 1)
    jobs.customer_aggregates_stream(spark, source, out, ck, file_glob="part-*.parquet")
    jobs.customer_rfm_stream(spark, source, rfm_out, rfm_ck, snap, file_glob="part-*.parquet")
    write_parts(second, source, 3, 2)
    jobs.customer_aggregates_stream(spark, source, out, ck, file_glob="part-*.parquet")
    jobs.customer_rfm_stream(spark, source, rfm_out, rfm_ck, snap, file_glob="part-*.parquet")
    everything = first.unionByName(second)
    assert rows_of(latest_rows(spark, out, "CustomerId"), 12) == rows_of(cust.customer_aggregates(everything), 12)
    assert rows_of(latest_rows(spark, rfm_out, "CustomerId"), 12) == \
        rows_of(cust.customer_rfm(everything, snap), 12)


def test_upsert_keeps_latest_and_replay_changes_nothing(spark, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    records = payments(spark, 0, 400)
    write_parts(records, source, 0, 4)
    out, ck = os.path.join(scratch, "up"), os.path.join(scratch, "up_ck")
    jobs.upsert_transactions_stream(spark, source, out, ck, file_glob="part-*.parquet")
    expected = rows_of(latest_per_key(records))
    assert rows_of(jobs.latest_payments(spark, out)) == expected
    write_parts(records, source, 4, 2)
    jobs.upsert_transactions_stream(spark, source, out, ck, file_glob="part-*.parquet")
    assert rows_of(jobs.latest_payments(spark, out)) == expected


def test_score_stream_equals_batch(spark, scratch):
    source = os.path.join(scratch, "requests")
    os.makedirs(source)
    rows = []
    for i in range(200):
        features = None if i % 17 == 0 else [float(i % 7), float(i % 3)] + ([1.0] if i % 19 == 0 else [])
        rows.append((i % 150, ts(2025, 7, 1) + dt.timedelta(seconds=(i * 37) % 500), i % 40, features))
    requests = spark.createDataFrame(rows, schemas.SCORE_REQUESTS)
    write_parts(requests, source, 0, 4)
    model = sc.RegisteredModel(2, "Production", ("a", "b"), (0.3, -0.2), -0.1)
    out, ck = os.path.join(scratch, "scored"), os.path.join(scratch, "scored_ck")
    jobs.score_stream(spark, source, out, ck, model, file_glob="part-*.parquet")
    streamed = latest_rows(spark, out, "RequestId")
    assert rows_of(streamed) == rows_of(sc.score_requests(requests, model))


def test_label_runs_stream_reloads_idempotently(spark, scratch):
    source = os.path.join(scratch, "runs")
    os.makedirs(source)
    schema = "RunId bigint, CustomerId bigint, is_high_risk int, SnapshotDate date, LabelledAt timestamp"
    runs = spark.createDataFrame([(r, c, (r + c) % 2, dt.date(2025, r, 1), dt.datetime(2025, r, 2))
                                  for r in range(2, 6) for c in range(10) if (r * c) % 4 != 1], schema)
    write_parts(runs, source, 0, 2)
    write_parts(runs.where("RunId = 3"), source, 2, 1)
    out, ck = os.path.join(scratch, "labels"), os.path.join(scratch, "labels_ck")
    jobs.label_runs_stream(spark, source, out, ck, file_glob="part-*.parquet")
    from riskweave.operators.labels import current_labels
    assert rows_of(jobs.latest_labels(spark, out)) == rows_of(current_labels(runs))


def test_a_new_checkpoint_merges_into_the_existing_table(spark, scratch):
    first, second = (os.path.join(scratch, name) for name in ("first", "second"))
    out = os.path.join(scratch, "payments")
    for folder, start in ((first, 0), (second, 20)):
        os.makedirs(folder)
        write_parts(payments(spark, start, 17), folder, 0, 2)
        jobs.upsert_transactions_stream(spark, folder, out, folder + "_ck", file_glob="part-*.parquet")
    everything = payments(spark, 0, 17).unionByName(payments(spark, 20, 17))
    assert rows_of(jobs.latest_payments(spark, out)) == rows_of(latest_per_key(everything))


def test_a_replayed_batch_changes_nothing(spark, scratch):
    path = os.path.join(scratch, "t")
    rows = lambda *r: spark.createDataFrame(r, "k long, v long")
    write_batch(rows((1, 1), (2, 1)), 0, path, "a")
    write_batch(rows((2, 2)), 1, path, "a")
    write_batch(rows((2, 2)), 1, path, "a")
    assert rows_of(latest_rows(spark, path, "k")) == [(1, 1), (2, 2)]
    assert spark.read.parquet(path).count() == 3  # what is written follows the batches, not the table


def test_scoring_goes_on_after_a_crash_within_a_batch(spark, scratch, monkeypatch):
    source = os.path.join(scratch, "requests")
    os.makedirs(source)
    requests = spark.createDataFrame([(i % 70, ts(2025, 7, 1) + dt.timedelta(seconds=(i * 37) % 90), i % 9, [float(i % 7)])
                                      for i in range(120)], schemas.SCORE_REQUESTS)
    write_parts(requests, source, 0, 4)
    model = sc.RegisteredModel(2, "Production", ("a",), (0.3,), -0.1)
    out, ck = os.path.join(scratch, "scored"), os.path.join(scratch, "scored_ck")
    seen = []

    def crash(rows, batch_id, *where):
        write_batch(rows, batch_id, *where)
        seen.append(batch_id)
        if seen == [0, 1]:
            raise RuntimeError("made up for the test: the machine is lost before the batch is committed")

    monkeypatch.setattr(jobs, "write_batch", crash)
    with pytest.raises(Exception, match="machine is lost"):
        jobs.score_stream(spark, source, out, ck, model, file_glob="part-*.parquet")
    jobs.score_stream(spark, source, out, ck, model, file_glob="part-*.parquet")
    assert seen == [0, 1, 1, 2, 3]
    assert rows_of(latest_rows(spark, out, "RequestId")) == rows_of(sc.score_requests(requests, model))


def test_aggregates_stream_from_a_table_of_several_files(spark, scratch):
    records = payments(spark, 0, 200)
    records.repartition(3).write.parquet(os.path.join(scratch, "transactions.parquet"))
    assert rows_of(streams.customer_aggregates_stream(spark, scratch), 12) == rows_of(cust.customer_aggregates(records), 12)


def test_rfm_stream_from_a_table_of_several_files(spark, scratch):
    records = payments(spark, 0, 200)
    records.repartition(3).write.parquet(os.path.join(scratch, "transactions.parquet"))
    assert rows_of(streams.customer_rfm_stream(spark, scratch), 12) == rows_of(cust.customer_rfm(records, streams.SNAPSHOT), 12)


def test_score_stream_from_a_table_of_several_files(spark, scratch, monkeypatch):
    requests = spark.createDataFrame([(i % 70, ts(2025, 7, 1) + dt.timedelta(seconds=(i * 37) % 90), i % 9, [float(i % 7)])
                                      for i in range(120)], schemas.SCORE_REQUESTS)
    requests.repartition(3).write.parquet(os.path.join(scratch, "score_requests.parquet"))
    model = sc.RegisteredModel(2, "Production", ("a",), (0.3,), -0.1)
    monkeypatch.setattr(streams, "read_table", lambda *_: None)
    monkeypatch.setattr(streams, "production_model", lambda _: model)
    assert rows_of(streams.score_stream(spark, scratch)) == rows_of(sc.score_requests(requests, model))


def test_upsert_stream_from_a_table_of_several_files(spark, scratch):
    records = payments(spark, 0, 200)
    records.repartition(3).write.parquet(os.path.join(scratch, "transactions.parquet"))
    assert rows_of(streams.upsert_transactions_stream(spark, scratch)) == rows_of(latest_per_key(records))
