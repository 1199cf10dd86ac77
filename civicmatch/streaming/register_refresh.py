"""Resumable register refresh: extract listing pages chunk by chunk, record
progress after every chunk, and upsert the new entries into the snapshot.

The pages are written once, sorted into chunks, so that each chunk reads only
its own. Chunks grow with the register, so their number stays bounded, and every
chunk is spread over several tasks. A stopped run resumes after the last recorded chunk; the result depends
only on the inputs, so a rerun or a resumed run yields the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmatch.operators.records import keep_latest
from civicmatch.plans.register import SNAPSHOT_COLUMNS, snapshot_of
from civicmatch.session import fresh_output, work_dir
from civicmatch.sources.listing_pages import last_page, page_records
from civicmatch.streaming.progress import (
    StopRequested, attempt_path, input_fingerprint, read_progress, write_progress,
)


PROGRESS_SCHEMA = "chunk int, current_page int, total_pages int, rows bigint, complete boolean, chunk_path string"
PAGES = -2  # the record of the pages themselves
UNNUMBERED = -1  # the chunk of pages whose URL has no page number


def refresh_register(spark: SparkSession, pages: DataFrame, register: DataFrame,
                     state_dir: str | None = None, chunk_pages: int = 25,
                     stop_after_chunks: int | None = None, most_chunks: int = 20) -> DataFrame:
    """Entries of all pages, whatever their number, in place of the stored ones with the same detail id.

    A chunk covers `chunk_pages` page numbers, or more if there would be over `most_chunks` chunks.
    """
    total = last_page(pages).first()["last_page"]  # fails when no pager link exists
    state = state_dir or f"{work_dir(spark, 'register_crawl')}/{input_fingerprint(pages, register)}"
    done = {r["chunk"]: r for r in read_progress(spark, state, PROGRESS_SCHEMA)}

    def record(chunk: int, path: str, page: int | None, rows: int, complete: bool) -> None:
        done[chunk] = {"chunk": chunk, "current_page": page, "total_pages": total, "rows": rows,
                       "complete": complete, "chunk_path": path}
        write_progress(spark, state, done[chunk], PROGRESS_SCHEMA)

    if PAGES not in done:
        seite = F.try_parse_url("url", F.lit("QUERY"), F.lit("seite")).try_cast("int")
        first, last = (number or 0 for number in pages.agg(F.min(seite), F.max(seite)).first())
        size = max(chunk_pages, -(-(last - first + 1) // most_chunks))
        chunk = F.coalesce(F.floor((seite - first) / size).cast("int"), F.lit(UNNUMBERED))
        path = attempt_path(state, "pages")
        (pages.withColumns({"seite": seite, "chunk": chunk}).repartition("chunk", F.col("page_id") % 16)
         .write.partitionBy("chunk").parquet(path))
        record(PAGES, path, None, 0, False)
    stored_pages = spark.read.parquet(done[PAGES]["chunk_path"])
    chunks = stored_pages.groupBy("chunk").agg(F.max("seite").alias("page")).orderBy("chunk").collect()
    left = [c for c in chunks if c["chunk"] not in done]
    rows = max(r["rows"] for r in done.values())
    for i, (chunk, page) in enumerate(left):
        if i == stop_after_chunks:
            raise StopRequested(f"stopped with {len(left) - i} of {len(chunks)} chunks pending")
        path = attempt_path(state, f"chunk_{chunk}")
        page_records(stored_pages.where(F.col("chunk") == chunk).drop("chunk", "seite")).write.parquet(path)
        rows += spark.read.parquet(path).count()
        record(chunk, path, page, rows, i == len(left) - 1)

    new = spark.read.parquet(*(done[c["chunk"]]["chunk_path"] for c in chunks))
    newest = keep_latest(new, ["transparenz_detail_id"],
                         [F.desc_nulls_last("source_page"), F.desc("page_id")])
    entries = newest.select(
        "transparenz_detail_id", "name", "empfaengerid", "letzte_datenaktualisierung",
        "detail_url", "source_page", F.col("fetched_at").alias("crawled_at"))
    stored = snapshot_of(register)
    kept = stored.join(entries.select("transparenz_detail_id"), "transparenz_detail_id", "left_anti")
    result = kept.unionByName(entries).select(*SNAPSHOT_COLUMNS)
    out = fresh_output(spark, "register_crawl", "snapshot")
    result.orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("empfaengerid")).write.parquet(out)
    return spark.read.parquet(out)
