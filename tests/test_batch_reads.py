"""Check that the hourly job's stages avoid rereading batches and recomputing rows. All events are synthetic."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from tests.rows import (
    append_to_stream,
    create_raw_messages_df,
    make_region_event,
    sale,
    write_to_topic,
    stream,
    values,
)
from tillflow.feeds import REGIONS, SALES
from tillflow.jobs.hourly import HourlyJob
from tillflow.session import cached_on_disk
from tillflow.sources.topics import FileTopics
from tillflow.streaming.admission import LateDataFilter
from tillflow.streaming.refine import FeedRefiner, fact_table
from tillflow.streaming.runner import await_queries
from tillflow.streaming.summaries import HOURLY_SALES, WindowedSummary


def count_input_rows(query) -> int:
    """Await a streaming query and sum ``numInputRows``. Spark counts a source row again each time a batch rereads it."""
    await_queries(query)
    return sum(progress.numInputRows for progress in query.recentProgress)


def test_late_data_filter_reads_each_fact_once(lake):
    late_data_filter = LateDataFilter(lake, HOURLY_SALES.name, HOURLY_SALES.lateness)
    admitted_table = HOURLY_SALES.admitted_table(lake)
    first_batch = [sale(1), sale(None), sale(2, "13:00")]
    resent_sale = sale(1, "13:10")
    late_sale = sale(3, "09:00")
    duplicate_sale = sale(4, "13:20")
    second_batch = [
        resent_sale,
        late_sale,
        duplicate_sale,
        duplicate_sale,
        sale(None, "13:30"),
        sale(5, None),
    ]
    for batch in (first_batch, second_batch, []):
        assert count_input_rows(
            late_data_filter.start_marking(
                stream(lake, SALES, *batch), admitted_table, [SALES.key]
            )
        ) <= len(batch)

    assert values(
        admitted_table.read(), "batch_id", "coalesce(sales_id, 0)", "is_first"
    ) == [
        *[(0, 0, True), (0, 1, True), (0, 2, True)],
        *[(1, 0, True), (1, 1, False), (1, 4, False), (1, 4, True)],
    ]
    lateness_df = HOURLY_SALES.lateness_table(lake).read()
    assert values(lateness_df, "batch_id", "incoming_rows", "late_rows") == [
        (0, 3, 0),
        (1, 5, 1),
        (2, 0, 0),
    ]


def test_refiner_reads_each_message_once(lake):
    raw_stream = append_to_stream(
        lake,
        create_raw_messages_df(
            lake.spark, sale(1), sale(1), sale(None), sale(2, amount=0), None
        ),
    )
    assert count_input_rows(FeedRefiner(lake, SALES).start(raw_stream)) == 5
    assert values(fact_table(lake, SALES).read(), "sales_id") == [1]


def test_summaries_share_materialized_city_lookup(lake, tmp_path, capsys):
    write_to_topic(
        tmp_path,
        REGIONS,
        make_region_event(1, "oakton"),
        make_region_event(1, "elm hill", "01:00"),
        make_region_event(2, None),
    )
    job = HourlyJob(lake, FileTopics(str(tmp_path)))
    job.ingest([REGIONS])
    job.refine([REGIONS])
    with patch.object(WindowedSummary, "update") as mock_update:
        job.summarize()

    (cities_df,) = {call.kwargs["cities"] for call in mock_update.call_args_list}
    assert values(cities_df, "region_id", "city") == [(1, "Elm Hill"), (2, None)]
    cities_df.explain()
    assert not re.search("Window|Exchange", capsys.readouterr().out)


def test_cached_on_disk_uses_no_memory_and_unpersists_on_failure(spark):
    with pytest.raises(OSError), cached_on_disk(spark.range(3)) as cached_df:
        assert cached_df.storageLevel.useDisk and not cached_df.storageLevel.useMemory
        raise OSError("made-up failure")
    assert not cached_df.storageLevel.useDisk
