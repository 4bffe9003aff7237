"""Streaming jobs end where the batch jobs are, across a stop and a restart.

Each test lands a table as a few ordered Parquet files, runs the streaming job
over the first files, lands the rest and runs it again on the same
checkpoint, then compares with the batch result.
"""

import os

from pyspark.sql import functions as F

from mergewatch.operators.documents import merge_documents_by_pr
from mergewatch.operators.reviews import count_approvals
from mergewatch.sources.documents import read_document_archive
from mergewatch.sources.payloads import fetch_failures
from mergewatch.streaming import documents, failures


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _slices(df, column, parts=4):
    probs = [i / parts for i in range(1, parts)]
    cuts = sorted(set(df.agg(F.percentile_approx(column, probs, 10_000)).first()[0]))
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(column) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(column) < F.lit(hi))
        out.append(df.filter(cond))
    return out


def test_compacting_keeps_the_current_rows(spark, tables, scratch):
    docs = read_document_archive(spark, tables["odd"])
    table = documents.documents_by_pr_table(spark, os.path.join(scratch, "t"))
    for batch_id, org in enumerate(sorted(r.org for r in docs.select("org").distinct().collect())):
        table.apply(documents.document_elements(docs.filter(F.col("org") == org)), batch_id)
    compacted = table.compacted_to(os.path.join(scratch, "t2"))
    assert _rows(compacted.current()) == _rows(table.current()) == _rows(merge_documents_by_pr(docs))


def test_upserts_do_not_depend_on_arrival_order(spark, tables, scratch):
    # The same documents applied in two different orders, one of them twice, give one table.
    docs = read_document_archive(spark, tables["odd"])
    orgs = sorted(r.org for r in docs.select("org").distinct().collect())
    forward = documents.documents_by_pr_table(spark, os.path.join(scratch, "forward"))
    backward = documents.documents_by_pr_table(spark, os.path.join(scratch, "backward"))
    for batch_id, org in enumerate(orgs):
        forward.apply(documents.document_elements(docs.filter(F.col("org") == org)), batch_id)
    for batch_id, org in enumerate(reversed(orgs + orgs[:1])):
        backward.apply(documents.document_elements(docs.filter(F.col("org") == org)), batch_id)
    assert _rows(forward.current()) == _rows(backward.current())


def test_valid_pages_do_not_depend_on_the_order_of_arrival(spark, tables, scratch):
    from mergewatch.sources.payloads import valid_pages
    from mergewatch.streaming.pages import current_valid_pages, start_valid_pages

    responses = spark.read.parquet(f"{tables['odd']}/api_responses.parquet")
    expected = sorted(map(repr, valid_pages(responses).collect()))
    for order in (F.desc("page"), F.xxhash64("body")):
        folder = f"{scratch}/{abs(hash(str(order)))}"
        # One file for each micro-batch, and some rows again in the last one.
        responses.repartitionByRange(5, order).write.parquet(f"{folder}/landing/a")
        stream = spark.readStream.schema(responses.schema).option("maxFilesPerTrigger", 2).parquet(f"{folder}/landing/*")
        start_valid_pages(stream, f"{folder}/pages", f"{folder}/checkpoint").awaitTermination()
        responses.limit(50).write.parquet(f"{folder}/landing/b")
        stream = spark.readStream.schema(responses.schema).parquet(f"{folder}/landing/*")
        start_valid_pages(stream, f"{folder}/pages", f"{folder}/checkpoint").awaitTermination()
        assert sorted(map(repr, current_valid_pages(spark, f"{folder}/pages").collect())) == expected
