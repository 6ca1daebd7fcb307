"""The streaming jobs survive stops, restarts and replayed batches, and end
with the same tables as the batch routing of all items."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelcat.operators import storage
from reelcat.sources.tables import read_table
from reelcat.streaming import comment_table, film_table

from oracle_check import normalise


def rows(df):
    """Rows in a fixed order, NaN made comparable."""
    return normalise([tuple(r) for r in df.collect()])


@pytest.fixture()
def items(spark, odd_root):
    return read_table(spark, odd_root, "crawl_items")


def write_in_two_parts(items, source):
    """Append the earlier and the later half of the items as separate files."""
    cut = items.select(F.percentile_approx("seq", 0.5)).first()[0]
    items.where(F.col("seq") <= cut).repartition(3).write.mode("append").parquet(source)
    return lambda: items.where(F.col("seq") > cut).repartition(3).write.mode("append").parquet(source)


def drop_last_commit(checkpoint):
    """Forget that the last batch finished, as a stop just before its commit would."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_film_upsert_restarts_and_replays(spark, items, tmp_path):
    source, table, checkpoint = str(tmp_path / "items"), str(tmp_path / "films"), str(tmp_path / "ck")
    write_rest = write_in_two_parts(items, source)
    film_table.start_film_upsert(spark, source, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    write_rest()
    film_table.start_film_upsert(spark, source, table, checkpoint, max_files_per_trigger=2).awaitTermination()
    expected = rows(storage.route_films(items))
    assert rows(film_table.read_films(spark, table)) == expected
    before = set(os.listdir(f"{table}/segments"))

    drop_last_commit(checkpoint)
    film_table.start_film_upsert(spark, source, table, checkpoint).awaitTermination()
    assert rows(film_table.read_films(spark, table)) == expected
    assert set(os.listdir(f"{table}/segments")) == before


def test_a_stop_within_a_write_leaves_nothing_that_counts(spark, items, tmp_path):
    """The folders that a stop leaves incomplete are made here by taking their completion marks away."""
    source, table, checkpoint = str(tmp_path / "items"), str(tmp_path / "films"), str(tmp_path / "ck")
    write_in_two_parts(items, source)()
    film_table.start_film_upsert(spark, source, table, checkpoint, max_files_per_trigger=2).awaitTermination()
    last = max(s.last for s in film_table.stored_segments(spark, table))
    for segment in film_table.stored_segments(spark, table):
        if segment.last == last:
            os.remove(os.path.join(segment.path, "_SUCCESS"))
    assert rows(film_table.read_films(spark, table)) != rows(storage.route_films(items))
    drop_last_commit(checkpoint)
    film_table.start_film_upsert(spark, source, table, checkpoint).awaitTermination()
    assert rows(film_table.read_films(spark, table)) == rows(storage.route_films(items))


def test_a_small_batch_writes_only_its_own_films(spark, items, tmp_path):
    table = str(tmp_path / "films")
    merge = film_table.merge_batch(table, keep_replaced=0)
    films = storage.film_items(items)
    merge(items, 0)
    written = []
    for batch_id in range(1, 10):
        before = {s.path for s in film_table.stored_segments(spark, table)}
        merge(films.where(F.col("seq") % 50 == batch_id), batch_id)
        written += [s for s in film_table.stored_segments(spark, table) if s.path not in before]
    whole = film_table.current_segments(spark, table)[0]
    assert (whole.first, whole.last) == (0, 0) and all(s.first > 0 for s in written)
    # One folder for each current segment: what merges replaced is gone.
    assert len(film_table.stored_segments(spark, table)) == len(film_table.current_segments(spark, table)) < 7
    assert rows(film_table.read_films(spark, table)) == rows(storage.route_films(items))


def test_merges_keep_segments_few_and_rewrites_rare():
    sizes, rewritten = [], 0
    for _ in range(1_000):
        sizes.append(10)
        count = film_table.segments_to_merge(sizes)
        if count > 1:
            merged = sum(sizes[-count:])
            sizes[-count:], rewritten = [merged], rewritten + merged
        assert len(sizes) <= 10
    assert rewritten <= 10 * 10_000


def test_comment_store_restarts_without_loss_or_repeats(spark, items, tmp_path):
    source, table, checkpoint = str(tmp_path / "items"), str(tmp_path / "comments"), str(tmp_path / "ck")
    write_rest = write_in_two_parts(items, source)
    comment_table.start_comment_store(spark, source, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    write_rest()
    drop_last_commit(checkpoint)
    comment_table.start_comment_store(spark, source, table, checkpoint, max_files_per_trigger=2).awaitTermination()
    got = comment_table.read_comments(spark, table)
    assert got.groupBy("seq", "position").count().where("count > 1").count() == 0
    assert rows(got) == rows(storage.route_comments(items))


def test_late_items_still_win_by_seq(spark, tmp_path):
    """An item captured late but with the greater seq replaces the earlier one."""
    from reelcat.schemas import CRAWL_ITEMS
    import datetime as dt

    def item(seq, day, title):
        values = {f.name: None for f in CRAWL_ITEMS.fields}
        values.update(seq=seq, captured_at=dt.datetime(2024, 6, day), item_type="movie", movie_id="7", rank=1,
                       title_cn=title)
        return tuple(values[f.name] for f in CRAWL_ITEMS.fields)

    source, table, checkpoint = str(tmp_path / "items"), str(tmp_path / "films"), str(tmp_path / "ck")
    spark.createDataFrame([item(2, 10, "newer")], CRAWL_ITEMS).write.mode("append").parquet(source)
    film_table.start_film_upsert(spark, source, table, checkpoint).awaitTermination()
    spark.createDataFrame([item(1, 1, "older"), item(3, 1, "late")], CRAWL_ITEMS).write.mode("append").parquet(source)
    film_table.start_film_upsert(spark, source, table, checkpoint).awaitTermination()
    assert [r["title_cn"] for r in film_table.read_films(spark, table).collect()] == ["late"]


def test_continuous_trigger_processes_what_arrives(spark, items, tmp_path):
    source, table, checkpoint = str(tmp_path / "items"), str(tmp_path / "films"), str(tmp_path / "ck")
    write_rest = write_in_two_parts(items, source)
    query = film_table.start_film_upsert(spark, source, table, checkpoint, processing_time="1 second")
    try:
        query.processAllAvailable()
        write_rest()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(film_table.read_films(spark, table)) == rows(storage.route_films(items))
