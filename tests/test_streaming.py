"""Check that streaming jobs produce the same results after a mid-batch failure and restart."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial
from itertools import count
from threading import Lock
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import collect_sorted_rows, make_shop_df, collect_first_column
from weirhouse.jobs import all_jobs
from weirhouse.operators.upsert import KeyedTable
from weirhouse.shop import SCHEMAS, UPDATE_SCHEMA
from weirhouse.sources import compaction
from weirhouse.sources.tables import Table
from weirhouse.streaming.alerts import alert_on_stalled_orders
from weirhouse.streaming.orders import maintain_current_orders, validate_and_route
from weirhouse.streaming.payments import maintain_mart, get_payable_orders
from weirhouse.streaming.replay import replay
from weirhouse.streaming.runner import StreamRunner, read_parquet_stream

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}


@pytest.fixture
def stops(monkeypatch):
    """Fail the second micro-batch right after its first table commit, then restart the stream.

    This leaves that table ahead of the checkpoint, while the job's other tables are not.
    """
    failed_batches = []
    original_publish = Table.publish
    original_run = StreamRunner.run

    def inject_failure(process_batch):
        def process_and_fail(batch):
            if batch.number != 1:
                return process_batch(batch)
            failed_batches.append(batch.number)
            publish_counter, lock = count(), Lock()

            def publish_first_only(table, version):
                with lock:
                    if next(publish_counter) == 0:
                        original_publish(table, version)
                raise RuntimeError("stopped")

            with monkeypatch.context() as patch:
                patch.setattr(Table, "publish", publish_first_only)
                process_batch(batch)

        return process_and_fail

    def run_with_restart(runner, stream, process_batch):
        try:
            original_run(runner, stream, inject_failure(process_batch))
        except StreamingQueryException as error:
            assert "RuntimeError: stopped" in str(error)
            original_run(runner, stream, process_batch)

    monkeypatch.setattr(StreamRunner, "run", run_with_restart)
    return failed_batches


def test_running_stream_keeps_catalog_table_up_to_date(spark, namespace, tmp_path):
    input_dir = tmp_path / "inbox"
    ts = datetime(2019, 1, 1)
    input_dir.mkdir()
    job = partial(
        maintain_current_orders,
        read_parquet_stream(spark, str(input_dir), UPDATE_SCHEMA),
        current=KeyedTable(namespace.table("orders"), "order_id"),
        runner=StreamRunner(str(tmp_path / "checkpoint"), every="100 milliseconds"),
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while not (spark.streams.active or future.done()):
            sleep(0.1)
        [query] = spark.streams.active
        try:
            for update_id, status in enumerate(["created", "shipped"]):
                update = make_shop_df(
                    spark, UPDATE_SCHEMA, [(update_id, ts, ts, "o", "c", status)]
                )
                update.write.parquet(str(input_dir), mode="append")
                # Wait twice: the first call may return after a file listing that predates the write.
                query.processAllAvailable()
                query.processAllAvailable()
                assert collect_sorted_rows(
                    namespace.read("orders").select("order_status")
                ) == [(status,)]
        finally:
            query.stop()
    future.result()


def test_alert_is_raised_on_timeout_and_retracted_by_late_update(spark, zone, tmp_path):
    start = datetime(2019, 1, 1)
    input_dir = str(tmp_path / "inbox")
    update_ids = count()
    alerts_table = KeyedTable(
        zone.table("alerts"), "order_id", by_month_of="created_at"
    )

    def collect_alerts_after(order_id, status, hour):
        update = (
            next(update_ids),
            start + timedelta(hours=hour),
            start,
            order_id,
            "c",
            status,
        )
        make_shop_df(spark, UPDATE_SCHEMA, [update]).write.parquet(
            input_dir, mode="append"
        )
        alert_on_stalled_orders(
            read_parquet_stream(spark, input_dir, UPDATE_SCHEMA),
            log=zone.table("log"),
            waiting=zone.table("waiting"),
            alerts=alerts_table,
            runner=StreamRunner(str(tmp_path / "checkpoint")),
        )
        return collect_sorted_rows(
            alerts_table.read().select("order_id", "progressed_at")
        )

    assert collect_alerts_after("slow", "created", 0) == []
    assert collect_alerts_after("other", None, 24) == []
    assert collect_alerts_after("other", None, 25) == [("slow", None)]
    assert collect_alerts_after("slow", "shipped", 30) == [
        ("slow", start + timedelta(hours=30))
    ]
    assert collect_alerts_after("slow", "approved", 24) == []
    assert collect_alerts_after("misdated", "shipped", -90) == []
    assert collect_alerts_after("misdated", "created", -80) == [("misdated", None)]
    assert collect_alerts_after("misdated", "approved", -70) == []


def test_compaction_bounds_routed_table_folder_count(spark, zone, monkeypatch):
    monkeypatch.setattr(compaction, "WRITES_BETWEEN_COMPACTIONS", 4)
    ts, folder_counts = datetime(2019, 1, 1), []
    updates = [(update_id, ts, ts, "o", "c", "created", ts) for update_id in range(9)]
    tables = {"staged": zone.table("staged"), "quarantine": zone.table("quarantine")}
    customers = make_shop_df(spark, SCHEMAS["customers"], [("c", "buyer")])

    def route_and_count(stream, runner):
        validate_and_route(stream, customers=customers, runner=runner, **tables)
        folder_counts.append(len(tables["staged"].version().folders))

    replay([make_shop_df(spark, UPDATE_SCHEMA, updates)], route_and_count, deliveries=9)
    assert max(folder_counts) <= 4 and zone.read("staged").count() == 9


def test_payment_rewrites_only_its_order_month_partition(spark, table, tmp_path):
    orders = [
        (f"o{month}", "c", "delivered", datetime(2018, month, 1)) for month in (1, 2, 3)
    ]
    customers = make_shop_df(spark, SCHEMAS["customers"], [("c", "u")])
    input_dir = str(tmp_path / "inbox")
    payable_orders = get_payable_orders(
        make_shop_df(spark, SCHEMAS["orders"], orders), customers
    )

    def get_folders_after_payments(*order_ids):
        payments = [(order_id, 1, "voucher", 1, 5.0) for order_id in order_ids]
        make_shop_df(spark, SCHEMAS["payments"], payments).write.parquet(
            input_dir, mode="append"
        )
        stream = read_parquet_stream(spark, input_dir, SCHEMAS["payments"])
        runner = StreamRunner(f"{input_dir}-progress")
        maintain_mart(stream, orders=payable_orders, mart=table, runner=runner)
        return set(table.version().folders)

    [rewritten] = get_folders_after_payments(
        "o1", "o2", "o3"
    ) - get_folders_after_payments("o2")
    assert rewritten.endswith("/purchase_year=2018/purchase_month=2018-02")
    assert collect_first_column(table.read().select("total_order_value")) == [
        5.0,
        5.0,
        10.0,
    ]
