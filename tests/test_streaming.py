"""Tests that streams resume after a failure at any point without losing or double-counting rows."""

import shutil
import threading
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from nthwise.jobs import streams, streams_sql
from nthwise.ml.bayes import BayesCounts
from nthwise.sources.store import TableStore
from nthwise.streaming import classification, ranks
from nthwise.streaming.batches import make_store_writer, run_available_now
from nthwise.streaming.ranks import alert_above, track_ranks, track_top_values
from nthwise.streaming.replay import replay_table
from tests.helpers import (
    assert_rows,
    count_scanned_rows,
    run_sql,
    stopping_after_commit,
    stopping_before_commit,
    table,
)
from tests.plain_bayes import ReferenceBayes, load_valid_sheets

STREAM_JOB_SOURCES = {
    "stream_rank_statistics": "readings",
    "stream_key_top_values": "readings",
    "stream_hourly_medians": "readings",
    "stream_rank_alerts": "readings",
    "stream_nb_training": "trait_sheets",
    "stream_nb_scoring": "trait_sheets",
}
PAIRS_SCHEMA = "id long, key long, v double"
EXAMPLES_SCHEMA = "id long, label double, active array<int>, at timestamp"


class FileStreamSource:
    """A Parquet directory exposed as ``stream``. Each ``deliver`` call appends one file."""

    def __init__(self, spark, directory, schema: str):
        directory.mkdir()
        self.spark = spark
        self.path = str(directory)
        self.schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self.path)

    def deliver(self, rows) -> None:
        table(self.spark, self.schema, rows).coalesce(1).write.mode("append").parquet(
            self.path
        )


@pytest.mark.parametrize("name", STREAM_JOB_SOURCES)
def test_resumes_after_failure(spark, hostile_dir, tmp_path, name):
    def run():
        return getattr(streams, name)(
            spark, str(hostile_dir), batches=2, out_dir=str(tmp_path)
        )

    # The second failure leaves a batch committed to the store but not to the checkpoint, so Spark replays it.
    for inject_failure in (stopping_before_commit, stopping_after_commit):
        with (
            inject_failure(version=2),
            pytest.raises(StreamingQueryException, match="stopped for the test"),
        ):
            run()
    assert_rows(run(), run_sql(hostile_dir, getattr(streams_sql, name.upper())))
    assert TableStore(spark, str(tmp_path)).last_batch == 1


def test_top_values_update_after_each_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store = TableStore(spark, str(tmp_path / "store"))
    input_dir.mkdir()

    def ingest_batch(name, ids, values):
        pq.write_table(
            pa.table({"id": ids, "key": ["a"] * len(ids), "v": values}),
            input_dir / f"{name}.parquet",
        )
        stream = spark.readStream.schema("id long, key string, v double").parquet(
            str(input_dir)
        )
        run_available_now(track_top_values(stream, store, "key", "v", "id", places=2))
        return store.read("top").drop("key")

    assert_rows(
        ingest_batch("first", [1, 2, 3], [9.0, 5.0, 1.0]), [(1, 1, 9.0), (2, 2, 5.0)]
    )
    assert_rows(
        ingest_batch("second", [1, 3, 4], [9.0, 1.0, 9.0]), [(1, 1, 9.0), (2, 4, 9.0)]
    )


def test_multi_file_table_is_replayed_without_staging(spark, tmp_path):
    spark.range(60, numPartitions=6).write.parquet(str(tmp_path / "table"))
    stream = replay_table(
        spark,
        str(tmp_path / "table"),
        "id long",
        "id",
        str(tmp_path / "staging"),
        batches=3,
    )
    store = TableStore(spark, str(tmp_path / "store"))
    run_available_now(
        make_store_writer(
            stream, store, lambda batch: store.append("copy", batch, F.lit(0))
        )
    )
    assert store.version >= 3 and store.read("copy").count() == 60
    assert not (tmp_path / "staging").exists()


@pytest.mark.parametrize("name", [*STREAM_JOB_SOURCES, "stream_scoring_with_refits"])
def test_processes_files_added_between_runs(spark, data_root, tmp_path, name):
    source = STREAM_JOB_SOURCES.get(name, "trait_sheets")
    all_rows = pq.read_table(data_root / "sf0.001" / f"{source}.parquet")
    table_dir = tmp_path / f"{source}.parquet"
    shutil.copy(data_root / "sf0.001" / "animals.parquet", tmp_path)
    table_dir.mkdir()
    for new_parts in ([0], [1], [2, 3]):
        for part in new_parts:
            pq.write_table(
                all_rows.take(list(range(part, len(all_rows), 4))),
                table_dir / f"part-{part}.parquet",
            )
        result = getattr(streams, name)(
            spark, str(tmp_path), out_dir=str(tmp_path / "out")
        )
        # Predictions depend on when the model was fitted, but each sheet must be scored exactly once.
        if name == "stream_nb_scoring":
            assert result.agg(F.sum("n")).first()[0] == len(pq.read_table(table_dir))
        elif name == "stream_scoring_with_refits":
            assert_rows(
                result.select("sheet_id"),
                pq.read_table(table_dir, columns=["sheet_id"]),
            )
        else:
            assert_rows(result, run_sql(tmp_path, getattr(streams_sql, name.upper())))


def test_replay_allows_file_to_directory_move_but_rejects_modified_files(
    spark, tmp_path
):
    path = tmp_path / "a table.parquet"
    store = TableStore(spark, str(tmp_path / "store"))

    def replay_and_collect_ids():
        stream = replay_table(
            spark, str(path), "id long", "id", str(tmp_path / "staging"), batches=2
        )
        run_available_now(
            make_store_writer(
                stream, store, lambda batch: store.append("copy", batch, F.lit(0))
            )
        )
        return sorted(row.id for row in store.read("copy").collect())

    pq.write_table(pa.table({"id": range(10)}), path)
    assert replay_and_collect_ids() == list(range(10)) and store.version == 2
    original_file = path.rename(tmp_path / "first")
    path.mkdir()
    original_file.rename(path / "0.parquet")
    pq.write_table(pa.table({"id": range(10, 20)}), path / "1.parquet")
    assert replay_and_collect_ids() == list(range(20))
    pq.write_table(pa.table({"id": range(10, 30)}), path / "1.parquet")
    with pytest.raises(RuntimeError, match="has changed or gone"):
        replay_and_collect_ids()


def test_small_batch_sorts_only_ranges_containing_target_ranks(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox", PAIRS_SCHEMA)
    store = TableStore(spark, str(tmp_path / "store"))
    with patch.object(
        ranks,
        "value_spans",
        side_effect=with_size_recording(ranks.value_spans, sizes := []),
    ):
        for rows in ([(n, n % 2, n // 2 + 1) for n in range(40_000)], [(-1, 0, 0.5)]):
            source.deliver(rows)
            run_available_now(track_ranks(source.stream, store, "key", "v", [8]))
    scanned_count, ranked_count = sizes[-1]
    assert scanned_count < 40_000 / 4 and ranked_count < 200
    expected = [
        (0, 8, 20_001, 7),
        (0, 10_001, 20_001, 10_000),
        (1, 8, 20_000, 8),
        (1, 10_000, 20_000, 10_000),
    ]
    assert_rows(store.read("ranks"), expected)


def with_size_recording(operator, sizes: list, argument: int = 0):
    def wrapper(*args, **kwargs):
        sizes.append((count_scanned_rows(args[argument]), args[argument].count()))
        return operator(*args, **kwargs)

    return wrapper


@pytest.mark.parametrize("places", [2, 1500])
def test_writes_top_values_only_for_changed_keys(spark, tmp_path, places):
    source = FileStreamSource(spark, tmp_path / "inbox", PAIRS_SCHEMA)
    store = TableStore(spark, str(tmp_path / "store"), buckets=2)
    for rows in (
        [(n, n % 3, n) for n in range(6000)],
        [(5999, 2, 5999), (-1, 1, -1), (-2, 0, 1e9)],
    ):
        source.deliver(rows)
        run_available_now(
            track_top_values(source.stream, store, "key", "v", "id", places=places)
        )
    (second_version_dir,) = (tmp_path / "store" / "data" / "top").glob("0000000002-*")
    assert pq.read_table(second_version_dir)["key"].to_pylist() == [0] * places
    assert store.read("top").count() == 3 * places
    assert_rows(
        store.read("top").filter("rank = 1").select("key", "id"),
        [(0, -2), (1, 5998), (2, 5999)],
    )


def test_alerts_join_thresholds_only_for_candidate_rows(spark, tmp_path):
    source = FileStreamSource(
        spark, tmp_path / "inbox", f"{PAIRS_SCHEMA}, at timestamp"
    )
    store = TableStore(spark, str(tmp_path / "store"))
    source.deliver([(n, n, {7: 200, 500: 200}.get(n, 100), None) for n in range(1000)])
    thresholds = spark.range(1000).selectExpr(
        "id AS key", "double(100 + id) AS threshold"
    )
    with patch.object(
        ranks,
        "join_lookup",
        side_effect=with_size_recording(ranks.join_lookup, sizes := [], argument=1),
    ):
        run_available_now(
            alert_above(
                source.stream,
                store,
                thresholds,
                "key",
                "v",
                id_column="id",
                arrival="at",
            )
        )
    assert sizes == [(2, 2)]
    assert_rows(store.read("alerts").select("id", "threshold"), [(7, 107)])


def test_high_dimensional_multiclass_model_scores_stream(spark, tmp_path, any_scale):
    rows = [(label, label, [label * 1000], None) for label in range(17)]
    source = FileStreamSource(spark, tmp_path / "inbox", EXAMPLES_SCHEMA)
    store = TableStore(spark, str(tmp_path / "store"))
    source.deliver(rows)
    model = BayesCounts.fit(table(spark, EXAMPLES_SCHEMA, rows), 1 << 18)
    run_available_now(classification.score_stream(source.stream, store, model, "at"))
    assert_rows(
        store.read("predictions").select("id", "prediction"),
        [(label, label) for label in range(17)],
    )


def test_scoring_continues_while_trainer_is_blocked_and_loads_each_model_once(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "inbox", EXAMPLES_SCHEMA)
    allow_save = threading.Event()
    registry = TableStore(spark, str(tmp_path / "models"))
    store = TableStore(spark, str(tmp_path / "scored"))
    save_model = classification.save_model
    with (
        patch.object(
            classification,
            "save_model",
            lambda *args: allow_save.wait(120) and save_model(*args),
        ),
        patch.object(
            classification, "scorer_of", wraps=classification.scorer_of
        ) as load_spy,
    ):
        trainer = classification.train_continuously(source.stream, registry, 2).start()
        scorer = classification.score_with_latest_model(
            source.stream, store, registry.path, "at"
        ).start()
        try:
            for i in range(4):
                if i == 2:
                    allow_save.set()
                    trainer.processAllAvailable()
                    trainer.stop()
                source.deliver([(i, i % 2, [i % 2], None)])
                scorer.processAllAvailable()
        finally:
            allow_save.set()
            trainer.stop()
            scorer.stop()
    expected = [
        (0, None, 0),
        (1, None, 0),
        (2, 0, registry.version),
        (3, 1, registry.version),
    ]
    assert_rows(
        store.read("predictions").select("id", "prediction", "model_version"), expected
    )
    assert load_spy.call_count == 1


def test_predictions_match_recorded_earlier_model_version_after_restarts(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.001"

    def run():
        return streams.stream_scoring_with_refits(
            spark, str(data_dir), batches=4, out_dir=str(tmp_path)
        )

    for inject_failure in (stopping_before_commit, stopping_after_commit):
        with (
            inject_failure(version=2),
            pytest.raises(StreamingQueryException, match="stopped for the test"),
        ):
            run()
    predictions = run().collect()
    all_ids = pq.read_table(data_dir / "trait_sheets.parquet")["sheet_id"].to_pylist()
    assert sorted(row.sheet_id for row in predictions) == sorted(all_ids)
    assert max(row.model_version for row in predictions) >= 2

    sheets_by_id = {}
    batch_by_sheet_id = {}
    models = {}
    for version, batch_file in enumerate(
        sorted((tmp_path / "scored" / "replay").rglob("*.parquet")), 1
    ):
        sheets_by_id |= load_valid_sheets(batch_file)
        batch_by_sheet_id = dict.fromkeys(sheets_by_id, version) | batch_by_sheet_id
        models[version] = ReferenceBayes(sheets_by_id.values())
    for row in predictions:
        if row.sheet_id in sheets_by_id and row.model_version:
            label, score = models[row.model_version].winner(
                sheets_by_id[row.sheet_id].features
            )
            assert (row.prediction, row.score) == (label, pytest.approx(score))
            assert row.model_version < batch_by_sheet_id[row.sheet_id]
        else:
            assert row.prediction is None
