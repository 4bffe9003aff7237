"""Fetching an organisation's pages from the hosting API, on executors, resumably.

A crawl has three stages: the organisation's repository list, each
repository's closed-PR list, then for every merged PR its reviews and the
combined status of its head commit. Lists are paged (100 per page) and end
at the first page that failed or is not a non-empty array. A page with fewer
than 100 elements does not end a list: the API may leave some out. Each stage's
lists are complete before the next one starts, so the many short steps along the
repository and PR lists never plan the far more numerous reviews and statuses.

Every response is stored before the next step uses it (``ResponseStore``),
so the crawl state *is* the stored responses: which lists still need pages,
and which PRs still lack reviews or a status, follows from them. A crawl
interrupted at any point therefore resumes from its last stored page, and a
first crawl is a resume from an empty store.

Planning a step reads the store's progress table, not the responses. It has one
narrow row for each response: the request, whether its list goes on, and the
repositories or merged PRs that the page lists. Each body is parsed for it once,
in the step after it was stored.
What a stage asks about is gathered once, before its first step; later steps follow
from the progress of the step before them alone.

Requests are rows; ``fetch_pages`` sends them from executors with ``mapInArrow``,
``REQUESTS_PER_CALL`` at a time, through a caller-supplied ``transport``:
``transport(requests: pandas.DataFrame) -> pandas.DataFrame`` with columns
``http_status`` and ``body``, one row per request (the request rows carry
``path`` and the request key). Credentials belong to the transport, never to
a column. The number of concurrent callers is the number of tasks. Failed requests
are sent once unless the caller allows more (``Retries``).

A transport that must know something about each request, such as the ETag of an
earlier answer, gets it from ``context``: a table that Spark joins to the requests
of each step, so that no task has to look anything up in a large store.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from mergewatch.operators.joins import lookup_join
from mergewatch.sources import payloads
from mergewatch.schemas import RESPONSE_KEY
from mergewatch.session import materialize, session_conf

# Requests whose answers are held in memory at once.
REQUESTS_PER_CALL = 100

# A step's requests are cached in as few partitions as they need: most steps send few.
ADAPTIVE_CACHE = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

# Endpoints that are crawled together, in order.
STAGES = (("repos",), ("pulls",), ("reviews", "status"))
ENDPOINTS = tuple(endpoint for stage in STAGES for endpoint in stage)

# Request paths of the hosting API's REST endpoints, by endpoint.
REPOS_PATH = "/orgs/%s/repos?per_page=100&page=%d"
PULLS_PATH = "/repos/%s/%s/pulls?state=closed&per_page=100&page=%d"
REVIEWS_PATH = "/repos/%s/%s/pulls/%d/reviews?per_page=100&page=%d"
STATUS_PATH = "/repos/%s/%s/commits/%s/status"

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("org_name", T.StringType()),
        T.StructField("repo_id", T.LongType()),
        T.StructField("pr_number", T.LongType()),
        T.StructField("head_sha", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# What a list page is read for: repositories, or PRs with their merge.
LISTED = """array<struct<id: long, name: string, owner: struct<login: string>,
             number: long, state: string, merged_at: string, head: struct<sha: string>>>"""

STORED_RESPONSE = T.StructType([*RESPONSE_SCHEMA, T.StructField("attempts", T.IntegerType())])
PROGRESS_SCHEMA = T.StructType(
    [
        *RESPONSE_SCHEMA.fields[:6],
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("usable", T.BooleanType()),
        T.StructField(
            "lists",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("owner", T.StringType()),
                        T.StructField("repo", T.StringType()),
                        T.StructField("pr_number", T.LongType()),
                        T.StructField("head_sha", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

Transport = Callable[[pd.DataFrame], pd.DataFrame]


class Retries(NamedTuple):
    """How often a failed request is sent again, and the seconds to wait before each time (the last one repeats)."""

    times: int = 0
    waits: tuple[float, ...] = ()

    def wait(self, attempt: int) -> None:
        if self.waits:
            time.sleep(self.waits[min(attempt, len(self.waits)) - 1])


def with_context(requests: DataFrame, context: DataFrame) -> DataFrame:
    """``requests`` with the other columns of ``context``, which has at most one row per request key."""
    request = F.struct(*RESPONSE_KEY).alias("_request")  # unlike its fields, never null
    # Joins sort by the hash first, which is much faster than comparing requests that begin alike.
    on = ["_hash", "_request"]
    key = [F.xxhash64(*RESPONSE_KEY).alias("_hash"), request]
    own = context.select(*key, *[c for c in context.columns if c not in RESPONSE_KEY])
    # Most steps ask for few pages: only their rows of the context are shuffled.
    own = own.join(requests.select(*key), on, "left_semi")
    return requests.select("*", *key).join(own, on, "left").drop(*on)


def fetch_pages(
    requests: DataFrame, transport: Transport, tasks: int = 8, retries: Retries = Retries(), context: DataFrame | None = None
) -> DataFrame:
    """Send each request row through ``transport`` on the executors; one response row each.

    A request that does not end with status 200 is repeated as ``retries`` allows, together
    with other failed requests of its task that were sent as often. The last answer counts, and ``attempts`` tells how often it was sent. The
    transport finds the number of the present attempt in ``attempt``, and the
    request's columns of ``context`` (null if it has no row there) beside it.
    """

    def call(batches):
        # Failed requests by how often they were sent; never many, so that few answers are held.
        failed: dict[int, pa.Table | None] = dict.fromkeys(range(1, retries.times + 1))

        def answered(batch: pa.Table, attempt: int):
            """The answers that count; requests that may be repeated join the failed ones."""
            sent = batch.to_pandas()
            sent["attempt"] = attempt
            answers = transport(sent)
            if len(answers) != len(batch):
                # A failed task is retried by Spark; the requests are reads, so resending is safe.
                raise ValueError(f"transport answered {len(answers)} of {len(batch)} requests")
            statuses, now = answers["http_status"].to_numpy().astype("int32"), pd.Timestamp.now(tz="UTC")
            out = batch.select(RESPONSE_KEY)
            for name, values in {
                "http_status": pa.array(statuses),
                "body": pa.array(answers["body"].to_numpy(object), pa.string(), from_pandas=True),
                "fetched_at": pa.repeat(pa.scalar(now, pa.timestamp("us", "UTC")), len(batch)),
                "attempts": pa.repeat(pa.scalar(attempt, pa.int32()), len(batch)),
            }.items():
                out = out.append_column(name, values)
            again = statuses != 200
            if attempt in failed and again.any():
                waiting = [] if failed[attempt] is None else [failed[attempt]]
                failed[attempt] = pa.concat_tables([*waiting, batch.filter(pa.array(again))])
                out = out.filter(pa.array(~again))
            yield from out.to_batches()

        def repeated(least: int):
            """Sends failed requests again where at least ``least`` were sent equally often."""
            for sent in failed:
                while failed[sent] is not None and len(failed[sent]) >= least:
                    batch, failed[sent] = failed[sent][:REQUESTS_PER_CALL], failed[sent][REQUESTS_PER_CALL:]
                    retries.wait(sent)
                    yield from answered(batch, sent + 1)

        for batch in batches:
            for at in range(0, len(batch), REQUESTS_PER_CALL):
                yield from answered(pa.Table.from_batches([batch[at : at + REQUESTS_PER_CALL]]), 1)
                yield from repeated(REQUESTS_PER_CALL)
        yield from repeated(1)

    if context is not None:
        requests = with_context(requests, context)
    # Transports get times as the session shows them.
    times = {c: F.col(c).cast("timestamp_ntz") for c, kind in requests.dtypes if kind == "timestamp"}
    return requests.withColumns(times).repartition(tasks).mapInArrow(call, STORED_RESPONSE)


def page_progress(responses: DataFrame) -> DataFrame:
    """Per response its request, whether its list goes on after it (``usable``), and the entries it ``lists``.

    Entries are repositories, or merged PRs; other responses list none.
    """
    endpoint = F.col("endpoint")
    entries = F.when(endpoint.isin(*payloads.LIST_ENDPOINTS), F.from_json("body", LISTED))

    def wanted(entry: Column) -> Column:
        merged = (F.coalesce(entry["state"], F.lit("closed")) == "closed") & (F.length(entry["merged_at"]) > 0)
        return (endpoint == "repos") | merged

    def cut(entry: Column) -> Column:
        fields = {"id": entry["id"], "owner": entry["owner"]["login"], "repo": entry["name"], "pr_number": entry["number"], "head_sha": entry["head"]["sha"]}
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    usable = F.when(endpoint == "status", False).otherwise(payloads.is_usable_list_page(F.col("http_status"), F.col("body")))
    return responses.select(*RESPONSE_KEY, "fetched_at", usable.alias("usable"), F.transform(F.filter(entries, wanted), cut).alias("lists"))


class ResponseStore:
    """Stored responses of one crawl: each step appends a folder ``step=<n>``.

    ``progress=<n>`` beside them holds the progress rows of the steps up to
    ``n`` that no earlier such folder covers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._step: int | None = None

    def _folders(self, kind: str, first: int = 0) -> DataFrame | None:
        """All rows of ``<kind>=<n>`` from ``first`` on, with ``n`` as a column."""
        try:
            schema = STORED_RESPONSE if kind == "step" else PROGRESS_SCHEMA
            rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(f"{self.path}/{kind}=*")
            return rows.filter(F.col(kind) >= first)
        except AnalysisException:
            return None

    def _last(self, kind: str) -> int:
        rows = self._folders(kind)
        files = rows.inputFiles() if rows is not None else []
        return max((int(found[1]) for file in files if (found := re.search(rf"/{kind}=(\d+)/[^/]*$", file))), default=-1)

    def read(self, attempts: bool = False) -> DataFrame:
        """All stored responses; with ``attempts``, also how often each request was sent."""
        rows = self._folders("step")
        if rows is None:
            rows = self.spark.createDataFrame([], STORED_RESPONSE)
        return rows.select(*RESPONSE_SCHEMA.names, *(["attempts"] if attempts else []))

    def add(self, responses: DataFrame) -> None:
        if self._step is None:
            self._step = self._last("step") + 1
        if "attempts" not in responses.columns:
            responses = responses.withColumn("attempts", F.lit(1))
        responses.write.mode("overwrite").parquet(f"{self.path}/step={self._step}")
        self._step += 1

    def progress(self, latest: bool = False) -> DataFrame | None:
        """``page_progress`` of all stored responses, of which only steps that are new since the last call are parsed.

        With ``latest``, only the steps that were parsed together last.
        """
        last, done = self._last("step"), self._last("progress")
        if last > done:
            fresh = self._folders("step", done + 1)
            page_progress(fresh).write.mode("overwrite").parquet(f"{self.path}/progress={last}")
        rows = self._folders("progress", last if latest else 0)
        return None if rows is None else rows.drop("progress")


def _request_columns(path: Column, page: Column | None = None, head_sha: Column | None = None) -> list[Column]:
    return [
        F.col("endpoint"),
        F.col("org_name"),
        F.col("repo_id").cast("bigint").alias("repo_id"),
        F.col("pr_number").cast("bigint").alias("pr_number"),
        (head_sha if head_sha is not None else F.lit(None)).cast("string").alias("head_sha"),
        (page if page is not None else F.lit(1)).cast("int").alias("page"),
        path.alias("path"),
    ]


def list_progress(progress: DataFrame) -> DataFrame:
    """Per list (any list endpoint): its last page and whether it has ended."""
    return progress.filter(F.col("endpoint") != "status").groupBy(
        "endpoint",
        "org_name",
        F.coalesce("repo_id", F.lit(-1)).alias("_repo"),
        F.coalesce("pr_number", F.lit(-1)).alias("_number"),
    ).agg(
        F.max("page").alias("_last"),
        F.bool_or(~F.col("usable")).alias("_ended"),
    )


def next_list_pages(lists: DataFrame, progress: DataFrame, endpoint: str, pages: int, begun: bool = False) -> DataFrame:
    """The next ``pages`` pages of every list of ``lists`` that has not ended (with ``begun``: and that ``progress`` holds).

    ``lists`` has ``org_name, repo_id, pr_number`` (NULL where the list has no
    such key) and the path columns of its endpoint (``owner``, ``repo``).
    """
    keyed = lists.withColumn("_repo", F.coalesce("repo_id", F.lit(-1))).withColumn(
        "_number", F.coalesce("pr_number", F.lit(-1))
    )
    mine = progress.filter(F.col("endpoint") == endpoint).drop("endpoint")
    if begun:
        mine = mine.filter(~F.col("_ended"))
    # The join sorts by these columns in turn: those that tell most rows apart come first.
    todo = keyed.join(mine, ["_number", "_repo", "org_name"], "inner" if begun else "left").filter(
        ~F.coalesce(F.col("_ended"), F.lit(False))
    )
    first = F.coalesce(F.col("_last"), F.lit(0)) + 1
    todo = todo.withColumn("page", F.explode(F.sequence(first, first + pages - 1)))
    return todo.withColumn("endpoint", F.lit(endpoint)).select(
        *_request_columns(_list_path(endpoint), F.col("page"))
    )


def _list_path(endpoint: str) -> Column:
    if endpoint == "repos":
        return F.format_string(REPOS_PATH, F.col("org_name"), F.col("page"))
    if endpoint == "pulls":
        return F.format_string(PULLS_PATH, F.col("owner"), F.col("repo"), F.col("page"))
    return F.format_string(REVIEWS_PATH, F.col("owner"), F.col("repo"), F.col("pr_number"), F.col("page"))


def repository_lists(kept: DataFrame) -> DataFrame:
    """One PR list per repository on the kept repository pages."""
    listed = kept.filter(F.col("endpoint") == "repos").select("org_name", F.explode("lists").alias("e"))
    return listed.select(
        "org_name",
        F.col("e.id").alias("repo_id"),
        F.lit(None).cast("bigint").alias("pr_number"),
        "e.owner",
        "e.repo",
    ).dropDuplicates(["org_name", "repo_id"])


def merged_prs(kept: DataFrame, repositories: DataFrame) -> DataFrame:
    """Merged PRs on the kept PR pages, with the owner and name their requests need.

    ``repositories`` is ``repository_lists`` of the same pages.
    """
    merged = kept.filter(F.col("endpoint") == "pulls").select("org_name", "repo_id", F.explode("lists").alias("e"))
    merged = merged.select("org_name", "repo_id", "e.pr_number", "e.head_sha")
    names = repositories.select("org_name", "repo_id", "owner", "repo")
    return lookup_join(merged, names, ["org_name", "repo_id"], spread=["pr_number"]).distinct()


def pending_statuses(progress: DataFrame, heads: DataFrame) -> DataFrame:
    """Status requests of the head commits ``heads`` that have no stored response yet."""
    done = (
        progress.filter(F.col("endpoint") == "status")
        .select("org_name", "repo_id", "head_sha")
        .distinct()
    )
    todo = heads.join(done, ["head_sha", "repo_id", "org_name"], "left_anti")
    return todo.withColumn("endpoint", F.lit("status")).withColumn(
        "pr_number", F.lit(None).cast("bigint")
    ).select(
        *_request_columns(
            F.format_string(STATUS_PATH, F.col("owner"), F.col("repo"), F.col("head_sha")),
            head_sha=F.col("head_sha"),
        )
    )


def pending_requests(spark: SparkSession, orgs: list[str], stored: DataFrame, pages: int = 1) -> DataFrame:
    """Every request a crawl of ``orgs`` would send next, given the ``stored`` responses (see ``plan_requests``)."""
    return plan_requests(spark, orgs, page_progress(stored), pages)


def pages_at_once(endpoint: str, pages: int) -> int:
    """How many of the next ``pages`` pages to ask a list for; review lists rarely have a second one."""
    return 1 if endpoint == "reviews" else pages


def requested_lists(spark: SparkSession, orgs: list[str], progress: DataFrame, endpoints: Sequence[str] = ENDPOINTS) -> dict[str, DataFrame]:
    """What each of ``endpoints`` is asked about: organisations, their repositories, merged PRs, or the head commits of these.

    It follows from the repository and PR pages in ``progress``, so it stays the same while a later stage is crawled.
    """
    lists = {}
    if "repos" in endpoints:
        lists["repos"] = spark.createDataFrame([(o, None, None) for o in orgs], "org_name string, repo_id long, pr_number long")
    below = [endpoint for endpoint in endpoints if endpoint != "repos"]
    if below:
        # The PR pages are read only for what is asked of each PR.
        listing = ["repos"] if below == ["pulls"] else ["repos", "pulls"]
        pages = progress.filter(F.col("org_name").isin(orgs) & F.col("endpoint").isin(listing))
        kept = payloads.kept_list_pages(pages, F.col("usable"))
        lists["pulls"] = materialize(repository_lists(kept))
    if "reviews" in below or "status" in below:
        merged = materialize(merged_prs(kept, lists["pulls"]))
        lists["reviews"] = merged.select("org_name", "repo_id", "pr_number", "owner", "repo").distinct()
        lists["status"] = merged.select("org_name", "repo_id", "head_sha", "owner", "repo").distinct()
    return {endpoint: lists[endpoint] for endpoint in endpoints}


def plan_requests(
    spark: SparkSession,
    orgs: list[str],
    progress: DataFrame,
    pages: int = 1,
    endpoints: Sequence[str] = ENDPOINTS,
    lists: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Every request to ``endpoints`` that a crawl of ``orgs`` would send next, given its progress.

    The first page of every list not yet requested, the next ``pages`` pages of
    repository and PR lists that have not ended (the next page of review
    lists, which rarely have a second page), and the status of every merged
    PR's head commit without a stored status. Only ``orgs`` are asked for,
    whatever else the store holds. ``lists`` is ``requested_lists``, if known.
    """
    if lists is None:
        lists = requested_lists(spark, orgs, progress, endpoints)
    progress = progress.filter(F.col("org_name").isin(orgs) & F.col("endpoint").isin(*endpoints))
    ends = list_progress(progress)
    planned = []
    for endpoint in endpoints:
        if endpoint == "status":
            planned.append(pending_statuses(progress, lists[endpoint]))
        else:
            planned.append(next_list_pages(lists[endpoint], ends, endpoint, pages_at_once(endpoint, pages)))
    return reduce(DataFrame.unionByName, planned)


def following_pages(lists: dict[str, DataFrame], progress: DataFrame, pages: int) -> DataFrame:
    """The requests to send after a step, given the ``progress`` of that step alone.

    A step asks for pages of all open lists of ``lists``, so those that it did not ask for have ended.
    """
    ends = list_progress(progress)
    begun = [next_list_pages(lists[e], ends, e, pages_at_once(e, pages), begun=True) for e in lists if e != "status"]
    return reduce(DataFrame.unionByName, begun)


def crawl(
    spark: SparkSession,
    orgs: list[str],
    transport: Transport,
    store: ResponseStore,
    tasks: int = 8,
    pages_per_step: int = 4,
    max_steps: int | None = None,
    retries: Retries = Retries(),
    context: DataFrame | None = None,
) -> DataFrame:
    """Fetch (or resume fetching) ``orgs`` into ``store`` until nothing is pending.

    Each step sends all pending requests of a stage at once, ``pages_per_step`` pages of
    every open list, and stores the responses before the next step is
    planned. Returns the stored responses.
    """
    steps = 0
    for endpoints in STAGES:
        known = None if context is None else context.filter(F.col("endpoint").isin(*endpoints))
        lists = None
        while max_steps is None or steps < max_steps:
            progress = store.progress(latest=lists is not None)
            if progress is None:
                progress = page_progress(store.read())
            if lists is None:
                lists = requested_lists(spark, orgs, progress, endpoints)
                pending = plan_requests(spark, orgs, progress, pages_per_step, endpoints, lists)
            else:
                pending = following_pages(lists, progress, pages_per_step)
            with session_conf(spark, ADAPTIVE_CACHE):
                pending.persist()
            if pending.isEmpty():
                pending.unpersist()
                break
            store.add(fetch_pages(pending, transport, tasks, retries, known))
            pending.unpersist()
            steps += 1
    return store.read()
