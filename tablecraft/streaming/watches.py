"""Stream jobs that remember something of their own for each client or zone.

Built-in aggregates cannot say that a run of failures has reached its third,
or that two busy spells have become one. These jobs keep a small state per key,
work out a batch's rows in arrays, and forget a key once nothing that may still
come can touch it. State and offsets are restored from the checkpoint after a
restart.

Where clients are many and each sends little, a call for each would cost far more
than its rows. There a state holds a bucket of clients, as a small Arrow table.

Times in the state are wall-clock microseconds. The watermark only decides when
to forget; it trails the streams by ``SLACK``, so no row in order is ever late.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tablecraft.functions import local_timestamp, strict_integer, wall_clock_micros
from tablecraft.operators import repeated
from tablecraft.streaming.reports import wall_clock_instant

# The functions that run inside tasks travel with them, so executors need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLACK = "1 hour"
BUCKETS = 256
MINUTE, HOUR, DAY = 60_000_000, 3_600_000_000, 86_400_000_000


def _wall_clock(micros: str) -> Column:
    """The ``timestamp_ntz`` of wall-clock microseconds."""
    day = F.floor(F.col(micros) / DAY).cast("int")
    return F.date_from_unix_date(day).cast("timestamp_ntz") + F.make_dt_interval(secs=(F.col(micros) - day * F.lit(DAY)) / 1_000_000)


def _forget_at(state: GroupState, micros: int) -> None:
    """Have the state's key called once more when the watermark has passed ``micros``."""
    state.setTimeoutTimestamp(max(micros // 1000, state.getCurrentWatermarkMs()) + 1)


def _packed(rows: pd.DataFrame) -> bytes:
    """``rows`` as bytes for a state."""
    table, sink = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(held: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(bytes(held)).read_pandas()


def _bucket(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)).alias("bucket")


def _requests(logs: DataFrame) -> DataFrame:
    """Requests of known clients with their time: ``ip``, ``url``, ``at``, ``event_time`` and ``status``."""
    timed = logs.where(F.col("ip").isNotNull() & (F.col("ip") != "-")).withColumn("time", local_timestamp("timestamp"))
    return timed.where(F.col("time").isNotNull()).select(
        "ip", "url", wall_clock_micros("time").alias("at"), wall_clock_instant("time").alias("event_time"),
        strict_integer("response_code", "int").alias("status"),
    )


def error_burst_alerts(logs: DataFrame, requests: int = 3, quiet_days: int = 7) -> DataFrame:
    """One row per run of at least ``requests`` failed requests of one client, as soon as it is that long.

    ``logs`` is a stream in order of ``timestamp``; batches may be cut anywhere
    between different times. Statuses 400 to 599 fail. Requests of a client at
    one time are one, which fails if all of them do. A run ends with a request
    that does not fail or a pause of more than ``quiet_days``. Returns ``ip``,
    ``first_error_at`` and ``alerted_at``. Run it in append mode.
    """
    longest = quiet_days * DAY

    def keep(runs: pd.DataFrame, state: GroupState) -> None:
        runs = runs[runs["at"] + longest >= state.getCurrentWatermarkMs() * 1000]
        if len(runs):
            state.update((_packed(runs),))
            _forget_at(state, int(runs["at"].min()) + longest)
        elif state.exists:
            state.remove()

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            keep(_unpacked(state.get[0]), state)
            return
        moments = pd.concat(frames).groupby(["ip", "at"], as_index=False)["failed"].all()
        moments = moments.assign(first=moments["at"], count=1, held=False)
        if state.exists:
            moments = pd.concat([_unpacked(state.get[0]).assign(failed=True, held=True), moments])
        moments = moments.sort_values(["ip", "at"], kind="stable", ignore_index=True)
        both_failed = moments["failed"] & moments["failed"].shift(1, fill_value=False)
        goes_on = both_failed & (moments["ip"] == moments["ip"].shift(1)) & (moments["at"].diff() <= longest)
        runs = moments.groupby((~goes_on).cumsum())
        moments["first"], moments["count"] = runs["first"].transform("first"), runs["count"].cumsum()
        last = moments[moments["failed"] & (moments["ip"] != moments["ip"].shift(-1))]
        keep(last[["ip", "first", "at", "count"]], state)
        alerts = moments[moments["failed"] & ~moments["held"] & (moments["count"] == requests)]
        yield alerts[["ip", "first", "at"]].rename(columns={"at": "alerted"})

    failed = F.coalesce(F.col("status").between(400, 599), F.lit(False)).alias("failed")
    rows = _requests(logs).select(_bucket("ip"), "ip", "at", "event_time", failed)
    alerts = rows.withWatermark("event_time", SLACK).groupBy("bucket").applyInPandasWithState(
        watch, "ip string, first bigint, alerted bigint", "runs binary", "append", GroupStateTimeout.EventTimeTimeout
    )
    return alerts.select("ip", _wall_clock("first").alias("first_error_at"), _wall_clock("alerted").alias("alerted_at"))


def recovered_requests(errors: DataFrame, successes: DataFrame, within_hours: int = 24) -> DataFrame:
    """For every server error, the client's earliest success after it, at most ``within_hours`` later.

    Both are streams over the access log, each in order of ``timestamp``;
    either may run ahead. Of ``errors`` only statuses 500 to 599 are used, of
    ``successes`` only 200 to 299. Run it in update mode: a row is sent when an
    error comes in and again when its success is found or an earlier one turns up.
    :func:`recovered_totals` turns the updates into one row per error.

    Rows of a client meet in stretches of ``within_hours``. A success also
    goes to the stretch before its own, where errors may wait for it. Clients and
    stretches share buckets, so a busy client is spread over many. Rows are
    forgotten when both streams have passed the end of the next stretch.
    """
    stretch = within_hours * HOUR

    same, error_key = ["ip", "stretch"], ["ip", "stretch", "url", "at"]

    def keep(errors: pd.DataFrame, successes: pd.DataFrame, state: GroupState) -> None:
        passed = state.getCurrentWatermarkMs() * 1000 // stretch - 2
        errors, successes = (rows[rows["stretch"] >= passed] for rows in (errors, successes))
        if len(errors) or len(successes):
            state.update((_packed(errors), _packed(successes)))
            _forget_at(state, int(pd.concat([errors["stretch"], successes["stretch"]]).min() + 3) * stretch)
        elif state.exists:
            state.remove()

    def match(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            keep(*map(_unpacked, state.get), state)
            return
        rows = pd.concat(frames)
        errors = rows[rows["error"]].groupby(error_key, as_index=False, dropna=False).size().rename(columns={"size": "copies"})
        errors, successes = errors.assign(before=-2), rows.loc[~rows["error"], ["ip", "stretch", "at"]]
        if state.exists:
            known, found = map(_unpacked, state.get)
            # A new copy of a known error is sent again, like a new error.
            errors = pd.concat([known, errors]).groupby(error_key, as_index=False, dropna=False).agg({"copies": "sum", "before": "min"})
            successes = pd.concat([found, successes])
        successes = successes.drop_duplicates().sort_values("at")
        errors = pd.merge_asof(
            errors.sort_values("at"), successes.rename(columns={"at": "recovered"}), left_on="at", right_on="recovered",
            by=same, direction="forward", allow_exact_matches=False, tolerance=stretch,
        )
        errors["recovered"] = errors["recovered"].fillna(-1).astype("int64")
        keep(errors.drop(columns="before").rename(columns={"recovered": "before"}), successes, state)
        yield errors.loc[errors["recovered"] != errors["before"], ["ip", "url", "at", "copies", "recovered"]]

    def prepared(logs: DataFrame, low: int, error: bool) -> DataFrame:
        rows = _requests(logs).where(F.col("status").between(low, low + 99)).withWatermark("event_time", SLACK)
        own = F.floor(F.col("at") / stretch)
        stretches = F.array(own) if error else F.array(own - 1, own)
        url = F.col("url") if error else F.lit(None).cast("string")
        met = rows.select("ip", url.alias("url"), "at", "event_time", F.lit(error).alias("error"), F.explode(stretches).alias("stretch"))
        return met.withColumn("bucket", _bucket("ip", "stretch"))

    matched = prepared(errors, 500, True).union(prepared(successes, 200, False)).groupBy("bucket").applyInPandasWithState(
        match,
        "ip string, url string, at bigint, copies bigint, recovered bigint",
        "errors binary, successes binary",
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    recovered = F.when(F.col("recovered") >= 0, _wall_clock("recovered"))
    return matched.select("ip", "url", _wall_clock("at").alias("error_at"), "copies", recovered.alias("recovered_at"))


def recovered_totals(updates: DataFrame) -> DataFrame:
    """One row per server error from all stored updates of :func:`recovered_requests`, repeated ones included.

    From one update to the next, copies only grow and a recovery only moves earlier.
    """
    latest = updates.groupBy("ip", "url", "error_at").agg(F.max("copies").alias("copies"), F.min("recovered_at").alias("recovered_at"))
    return repeated(latest, "copies")


def zone_busy_spells(decoded: DataFrame, arrival: str, pause_minutes: int = 10, allowance_hours: int = 24) -> DataFrame:
    """Runs of pickups in one zone, each at most ``pause_minutes`` after the one before, as they stand after a batch.

    ``decoded`` is a stream of trips in order of ``arrival``. A trip counts if
    it came in at most ``allowance_hours`` after its pickup. Run it in update
    mode: a batch sends every spell it has changed. A late trip may join two spells
    into one; :func:`busy_spell_totals` leaves only what they have become.

    A spell is forgotten when no trip that may still count could join it.
    """
    pause, allowance = pause_minutes * MINUTE, allowance_hours * HOUR

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            spells = np.array(state.get, np.int64)
            kept = spells[:, spells[1] > state.getCurrentWatermarkMs() * 1000 - allowance - pause]
            if kept.shape[1]:
                state.update(tuple(kept.tolist()))
                _forget_at(state, int(kept[1].min()) + allowance + pause)
            else:
                state.remove()
            return
        at, counts = np.unique(pd.concat(frames)["at"].to_numpy(np.int64), return_counts=True)
        old = np.array(state.get, np.int64) if state.exists else np.empty((3, 0), np.int64)
        every = np.concatenate([old, [at, at, counts]], axis=1)
        every = every[:, np.lexsort((every[1], every[0]))]
        reach = np.maximum.accumulate(every[1])
        opens = np.flatnonzero(np.append(True, every[0][1:] - reach[:-1] > pause))
        spells = np.stack([every[0][opens], np.maximum.reduceat(every[1], opens), np.add.reduceat(every[2], opens)])
        state.update(tuple(spells.tolist()))
        _forget_at(state, int(spells[1].min()) + allowance + pause)
        before = set(zip(*old.tolist(), strict=True))
        changed = [spell for spell in zip(*spells.tolist(), strict=True) if spell not in before]
        yield pd.DataFrame([(key[0], *spell) for spell in changed], columns=["zone", "start", "end", "trips"])

    came = F.col(arrival).cast("timestamp_ntz")
    timed = decoded.where(F.col("pulocation_id").isNotNull() & (wall_clock_micros(came) - wall_clock_micros("tpep_pickup_datetime") <= allowance))
    rows = timed.withColumn("came", came).select(
        F.col("pulocation_id").alias("zone"), wall_clock_micros("tpep_pickup_datetime").alias("at"), wall_clock_instant("came").alias("event_time")
    )
    spells = rows.withWatermark("event_time", SLACK).groupBy("zone").applyInPandasWithState(
        follow,
        "zone int, start bigint, end bigint, trips bigint",
        "starts array<bigint>, ends array<bigint>, trips array<bigint>",
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    return spells.select(
        F.col("zone").alias("pulocation_id"), _wall_clock("start").alias("spell_start"), _wall_clock("end").alias("spell_end"), "trips"
    )


def busy_spell_totals(updates: DataFrame) -> DataFrame:
    """One row per spell from all stored updates of :func:`zone_busy_spells`.

    A spell only grows, so whatever it has taken in lies inside its last form.
    """
    grown = updates.groupBy("pulocation_id", "spell_start").agg(F.max("spell_end").alias("spell_end"), F.max("trips").alias("trips"))
    earlier = Window.partitionBy("pulocation_id").orderBy("spell_start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.col("spell_start") <= F.max("spell_end").over(earlier), F.lit(False))
    return grown.withColumn("covered", covered).where(~F.col("covered")).drop("covered")
