"""Access log monitoring: denial alerts, sessionization, and detection of access after an employee has left."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffhouse.operators.rows import union_all
from staffhouse.sources.keyed_table import DELETED, KeyedTable
from staffhouse.sources.scratch import materialize
from staffhouse.sources.store import Draft, Store
from staffhouse.sources.tables import ACCESS_REQUESTS, CHANGES, stream_table
from staffhouse.streaming.redeliveries import deduplicate_stream
from staffhouse.streaming.sink import write_to_store
from staffhouse.warehouse.access import ALLOWED, evaluate_access_requests
from staffhouse.warehouse.dimensions import filter_valid_emp_ids
from staffhouse.warehouse.staging import parse_staged_rows
from staffhouse.warehouse.views import DIRECTOR

ALERTS = KeyedTable("security.denial_alerts", ("emp_id", "window_start"))
VISITS = KeyedTable("security.visits", ("emp_id", "started_at"))
USE_AFTER_LEAVING = "security.use_after_leaving"
LOGIN_EVENTS = "security.login_events"

_SALT_BUCKETS_PROPERTY = "lanes_of_leavers"
_MIN_REQUESTS_PER_SALT = 100
_VISIT_COUNTS = ("requests", "denied", "director_reads")


def _login_requests(requests: DataFrame) -> DataFrame:
    """Filter to requests with a valid `emp_id` and select the columns these jobs need."""
    return filter_valid_emp_ids(evaluate_access_requests(requests)).selectExpr(
        "request_id",
        "requested_at",
        "emp_id",
        f"decision = '{ALLOWED}' AS allowed",
        f"decision = '{ALLOWED}' AND object_name = '{DIRECTOR.name}' AS saw_full_ssn",
    )


def alert_on_denials(
    requests: DataFrame, store: Store, every: str | None = None, threshold: int = 3
) -> StreamingQuery:
    """Upsert into `ALERTS` each window in which a login had at least `threshold` denied requests.

    Windows are ten minutes long and slide every five. A late request updates the counts of its windows and never
    creates a duplicate alert.
    """
    counts = (
        deduplicate_stream(_login_requests(requests), "request_id")
        .groupBy("emp_id", F.window("requested_at", "10 minutes", "5 minutes"))
        .agg(
            F.count_if(~F.col("allowed")).alias("denied"),
            F.count("*").alias("requests"),
        )
        .selectExpr("emp_id", "window.start AS window_start", "denied", "requests")
    )
    return write_to_store(
        counts.filter(F.col("denied") >= threshold),
        store,
        "alerts",
        ALERTS.merge,
        every,
        "update",
    )


def sessionize_visits(
    requests: DataFrame, store: Store, every: str | None = None, gap: str = "30 minutes"
) -> StreamingQuery:
    """Maintain each login's sessions in `VISITS`. Consecutive requests at most `gap` apart share a session.

    Spark's session windows need a watermark, which would drop late requests, and sort all of a login's requests in
    one task. Instead, each batch is pre-aggregated by login and tumbling window of length `gap`, which cannot span
    two sessions. These partial sessions are then merged with the login's stored sessions, so even the shared login
    (a hot key) contributes only two rows per hour at the default gap.
    """

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        window_stats = batch.groupBy("emp_id", F.window("requested_at", gap)).agg(
            F.min("requested_at").alias("started_at"),
            F.max("requested_at").alias("ended_at"),
            F.count("*").alias("requests"),
            F.count_if(~F.col("allowed")).alias("denied"),
            F.count_if("saw_full_ssn").alias("director_reads"),
        )
        partial_sessions = window_stats.drop("window").withColumn("is_new", F.lit(True))
        if VISITS.name in draft:
            partial_sessions = materialize(partial_sessions, store.spark)
            stored_sessions = VISITS.read(
                draft, matching=partial_sessions.select("emp_id")
            )
            partial_sessions = partial_sessions.unionByName(
                stored_sessions.withColumn("is_new", F.lit(False))
            )
        VISITS.merge(draft, _visit_changes(partial_sessions, gap))

    deduplicated = deduplicate_stream(_login_requests(requests), "request_id")
    return write_to_store(deduplicated, store, "visits", write_batch, every)


def _visit_changes(partial_sessions: DataFrame, gap: str) -> DataFrame:
    """Return upserts for sessions with new requests, and deletes for the stored sessions that they supersede."""
    login_window = Window.partitionBy("emp_id").orderBy("started_at", "is_new")
    prev_max_end = F.max("ended_at").over(
        login_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "opens", F.col("started_at") > prev_max_end + F.expr(f"INTERVAL {gap}")
    )
    sessions = (
        flagged.withColumn("visit", F.count_if("opens").over(login_window))
        .groupBy("emp_id", "visit")
        .agg(
            F.min("started_at").alias("start"),
            F.max("ended_at").alias("ended_at"),
            *[F.sum(column).alias(column) for column in _VISIT_COUNTS],
            F.bool_or("is_new").alias("changed"),
            F.expr(
                "collect_list(started_at) FILTER (WHERE NOT is_new) AS stored_starts"
            ),
        )
        .filter("changed")
        .withColumn(
            "started_at", F.expr("explode(array_union(array(start), stored_starts))")
        )
    )
    return sessions.selectExpr(
        "emp_id",
        "started_at",
        "ended_at",
        *_VISIT_COUNTS,
        f"started_at != start AS {DELETED}",
    )


def detect_use_after_leaving(
    changes: DataFrame,
    requests: DataFrame,
    store: Store,
    every: str | None = None,
    days: int = 30,
) -> StreamingQuery:
    """Append to `USE_AFTER_LEAVING` each request made within `days` after a delete of its login, in any arrival order.

    Deletes and requests are deduplicated and stored in `LOGIN_EVENTS`. Each pair is emitted only by the batch in
    which its second event arrives. The matches, which for a shared login are the cross product of its deletes and
    requests, are therefore written directly to files, without being shuffled or held in state. Hot logins are salted
    with up to one bucket per shuffle partition, using the partition count from the first start, which the stream
    retains across restarts.
    """
    draft = store.draft()
    if _SALT_BUCKETS_PROPERTY not in draft.notes:
        draft.notes[_SALT_BUCKETS_PROPERTY] = int(
            store.spark.conf.get("spark.sql.shuffle.partitions")
        )
        draft.publish()
    max_salts = draft.notes[_SALT_BUCKETS_PROPERTY]

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        old_events = draft.read(LOGIN_EVENTS) if LOGIN_EVENTS in draft else None
        new_deletes, new_reqs = _split_deletes_and_requests(
            draft.append(LOGIN_EVENTS, batch)
        )
        joins = [(new_deletes, new_reqs)]
        if old_events is not None:
            old_deletes, old_reqs = _split_deletes_and_requests(old_events)
            joins.append(
                (
                    old_deletes.join(
                        new_reqs.select("emp_id").distinct(), "emp_id", "left_semi"
                    ),
                    new_reqs,
                )
            )
            joins.append(
                (
                    new_deletes,
                    old_reqs.join(new_deletes.select("emp_id"), "emp_id", "left_semi"),
                )
            )
        draft.append(
            USE_AFTER_LEAVING,
            union_all(
                _join_requests_after_deletes(*dfs, days, max_salts) for dfs in joins
            ),
        )

    deletes = filter_valid_emp_ids(parse_staged_rows(changes.filter("is_delete")))
    events = [
        deduplicate_stream(
            deletes.selectExpr("change_id", "emp_id", "changed_at AS left_at"),
            "change_id",
        ),
        deduplicate_stream(
            _login_requests(requests).drop("saw_full_ssn"), "request_id"
        ),
    ]
    return write_to_store(union_all(events), store, "leavers", write_batch, every)


def _split_deletes_and_requests(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        events.filter("change_id IS NOT NULL").select("change_id", "emp_id", "left_at"),
        events.filter("request_id IS NOT NULL").select(
            "request_id", "emp_id", "requested_at", "allowed"
        ),
    )


def _join_requests_after_deletes(
    deletes: DataFrame, requests: DataFrame, days: int, max_salts: int
) -> DataFrame:
    """Join each delete to its login's requests in the following `days`, using a salted, binned range join.

    The join key is login, time bin (`period`) and salt (`lane`). Each request has one bin and one salt; each delete
    is replicated to the two bins that its range overlaps and to all of their salts. Only bins with many requests
    have more than one salt, so salting does not replicate the deletes of other logins.
    """

    def bin_sql(timestamp_col: str) -> str:
        return f"floor(unix_date(date({timestamp_col})) / {days})"

    keys = ["emp_id", "period"]
    binned_reqs = requests.withColumn("period", F.expr(bin_sql("requested_at")))
    binned_deletes = deletes.withColumn(
        "period",
        F.expr(f"explode(array({bin_sql('left_at')}, {bin_sql('left_at')} + 1))"),
    )
    salt_count = F.expr(
        f"least(ceil(count(*) / {_MIN_REQUESTS_PER_SALT}), {max_salts}) AS lanes"
    )
    hot_keys = materialize(
        binned_reqs.groupBy(*keys).agg(salt_count).filter("lanes > 1")
    )

    def salt_and_repartition(events: DataFrame, salt: str) -> DataFrame:
        salted = (
            events.join(hot_keys, keys, "left")
            .fillna({"lanes": 1})
            .withColumn("lane", F.expr(salt))
            .drop("lanes")
        )
        # Repartition explicitly: AQE would coalesce partitions by join input size, a poor predictor of output size.
        return salted.repartition(max_salts, *keys, "lane").hint("merge")

    return (
        salt_and_repartition(binned_reqs, "pmod(xxhash64(request_id), lanes)")
        .join(
            salt_and_repartition(binned_deletes, "explode(sequence(0L, lanes - 1))"),
            [*keys, "lane"],
        )
        .filter(
            f"requested_at > left_at AND requested_at <= left_at + INTERVAL {days} DAYS"
        )
        .select(
            "change_id", "request_id", "emp_id", "left_at", "requested_at", "allowed"
        )
    )


def stream_denied_access(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the access log and return alerts for logins that were denied repeatedly within ten minutes."""
    store = Store.scratch(spark)
    alert_on_denials(
        stream_table(spark, folder, ACCESS_REQUESTS), store
    ).awaitTermination()
    return ALERTS.read(store.current())


def stream_access_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the access log and return each login's sessions, with counts of the reads that exposed unmasked SSNs."""
    store = Store.scratch(spark)
    sessionize_visits(
        stream_table(spark, folder, ACCESS_REQUESTS), store
    ).awaitTermination()
    return VISITS.read(store.current())


def stream_access_after_leaving(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change feed and access log, and return the requests made with deleted employees' logins."""
    store = Store.scratch(spark)
    changes = stream_table(spark, folder, CHANGES)
    requests = stream_table(spark, folder, ACCESS_REQUESTS)
    detect_use_after_leaving(changes, requests, store).awaitTermination()
    return store.current().read(USE_AFTER_LEAVING)
