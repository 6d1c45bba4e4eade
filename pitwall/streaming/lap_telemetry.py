"""Lap summaries of car telemetry while laps and samples still arrive.

Laps and samples are two streams, and either may run ahead.  They meet in one keyed
state per session and car, which holds the car's laps and the samples that no lap has
settled yet.  Every micro-batch gives the cars it touched new summaries.

``lateness`` bounds the state.  A row may come up to that much session time behind the
latest one of its stream and car; later ones are passed over.  So a sample can be added
to its lap's totals and forgotten as soon as neither a copy of it nor another lap around
it can come any more.  Without a bound nothing is forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitwall.functions.numbers import decimal_to_long, nan_to_null, truncate_to_long
from pitwall.functions.text import clean_text
from pitwall.operators.telemetry import CAR_KEY, DRS_OPEN
from pitwall.streaming.storage import read_or_none
from pitwall.streaming.telemetry import TableUpserter

TOTALS = ["samples", "speeds", "speed", "full", "throttles", "brakes", "open"]
LAP = np.dtype([("key", "f8"), ("number", "i8"), ("row", "i8"), ("start", "i8"), ("end", "i8"), ("top", "f8"), *((c, "f8") for c in TOTALS)])
SAMPLE = np.dtype([("at", "i8"), ("speed", "f8"), ("throttle", "f8"), ("brake", "?"), ("open", "?")])
#: Stands for a missing lap number: the last of all.
NO_NUMBER = np.iinfo(np.int64).max

_STATE = "laps binary, samples binary, latest_lap long, latest_sample long"
_SUMMARY = (
    "series string, season long, round_number long, session_type string, DriverNumber long, LapNumber long, samples long, "
    "max_speed double, mean_speed double, full_throttle_share double, brake_share double, drs_open_share double"
)


class CarLaps:
    """The laps of one car in one session with the totals of their samples, and samples not yet settled."""

    def __init__(self, laps: bytes = b"", samples: bytes = b"", latest_lap: int = -(2**62), latest_sample: int = -(2**62)):
        self.laps, self.samples = np.frombuffer(laps, LAP), np.frombuffer(samples, SAMPLE)
        self.latest_lap, self.latest_sample = latest_lap, latest_sample

    def add(self, laps: np.ndarray, samples: np.ndarray, lateness: int | None) -> None:
        """Take in new rows; of laps with one key the first delivered counts, and samples of one time are copies."""
        if lateness is not None:
            laps, samples = laps[laps["end"] >= self.latest_lap - lateness], samples[samples["at"] >= self.latest_sample - lateness]
        laps = np.concatenate([self.laps, laps])
        laps = laps[np.lexsort((laps["row"], laps["key"]))]
        self.laps = laps[np.unique(laps["key"], return_index=True)[1]]
        samples = np.concatenate([self.samples, samples])
        self.samples = samples[np.unique(samples["at"], return_index=True)[1]]
        self.latest_lap = max(self.latest_lap, *self.laps["end"].tolist(), -(2**62))
        self.latest_sample = max(self.latest_sample, int(self.samples["at"][-1]) if len(self.samples) else -(2**62))

    def totals(self, samples: np.ndarray) -> np.ndarray:
        """The laps with ``samples`` added to them; a sample on two laps belongs to the smaller number."""
        laps, free = self.laps.copy(), np.ones(len(samples), bool)
        for i in np.argsort(laps["number"], kind="stable"):
            lap = laps[i : i + 1]
            begin, end = np.searchsorted(samples["at"], lap["start"][0]), np.searchsorted(samples["at"], lap["end"][0], "right")
            own = samples[begin:end][free[begin:end]]
            free[begin:end] = False
            speed, throttle = own["speed"][~np.isnan(own["speed"])], own["throttle"]
            lap["top"] = max(lap["top"][0], *speed.tolist(), -np.inf)
            added = (len(own), len(speed), speed.sum(), np.sum((throttle >= 98) & (throttle <= 100)), np.sum(throttle <= 100), own["brake"].sum(), own["open"].sum())
            for name, value in zip(TOTALS, added, strict=True):
                lap[name] += value
        return laps

    def forget(self, lateness: int) -> None:
        """Settle samples, and drop laps that no row can reach any more.

        A lap that still comes ends after all laps that are too late.  So it can't hold a
        sample from before the start of one of those.
        """
        over = self.laps["start"][self.laps["start"] < self.latest_lap - lateness]
        settled = min(int(over.max()) if len(over) else -(2**62), self.latest_sample - lateness)
        at = np.searchsorted(self.samples["at"], settled)
        self.laps = self.totals(self.samples[:at])
        self.samples = self.samples[at:]
        self.laps = self.laps[self.laps["end"] >= min(settled, self.latest_lap - lateness)]

    def state(self) -> tuple[bytes, bytes, int, int]:
        return self.laps.tobytes(), self.samples.tobytes(), self.latest_lap, self.latest_sample


def _summaries(laps: np.ndarray, key: tuple) -> pd.DataFrame:
    """A row for each lap number, also without samples, as an earlier row may need to be replaced."""
    rows = pd.DataFrame({c: laps[c] for c in ("number", "top", *TOTALS)})
    rows = rows.groupby("number", as_index=False).agg({"top": "max"} | dict.fromkeys(TOTALS, "sum"))
    share = {name: rows[part] / rows[of].where(rows[of] > 0) for name, part, of in (
        ("mean_speed", "speed", "speeds"), ("full_throttle_share", "full", "throttles"),
        ("brake_share", "brakes", "samples"), ("drs_open_share", "open", "samples"),
    )}
    number = rows["number"].astype("Int64").where(rows["number"] != NO_NUMBER)
    own = {name: [value] * len(rows) for name, value in zip(CAR_KEY, key, strict=True)}
    return pd.DataFrame(own | {"LapNumber": number, "samples": rows["samples"].astype("int64"), "max_speed": rows["top"].where(rows["speeds"] > 0), **share})


def _update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState, lateness: int | None) -> Iterator[pd.DataFrame]:
    car = CarLaps(*state.get) if state.exists else CarLaps()
    for rows in frames:
        given = rows[rows["is_lap"]]
        laps = np.zeros(len(given), LAP)
        laps["key"], laps["top"] = given["lap_key"], -np.inf
        for name in ("number", "row", "start", "end"):
            laps[name] = given[name]
        given = rows[~rows["is_lap"]]
        samples = np.zeros(len(given), SAMPLE)
        for name in SAMPLE.names:
            samples[name] = given[name]
        car.add(laps, samples, lateness)
    yield _summaries(car.totals(car.samples), key)
    if lateness is not None:
        car.forget(lateness)
    state.update(car.state())


def _lap_rows(laps: DataFrame) -> DataFrame:
    """Laps as :func:`pitwall.operators.telemetry.lap_spans` reads them, repeats still there."""
    kind = dict(laps.dtypes)["DriverNumber"]
    return laps.select(
        "series", "season", "round_number", clean_text("session_type").alias("session_type"),
        decimal_to_long("DriverNumber", kind).alias("DriverNumber"), F.lit(True).alias("is_lap"),
        F.coalesce("LapNumber", F.lit(float("-inf"))).alias("lap_key"),
        F.coalesce(truncate_to_long("LapNumber"), F.lit(NO_NUMBER)).alias("number"),
        F.col("row_order").alias("row"), F.col("LapStartTime").alias("start"), F.col("Time").alias("end"),
    ).where("DriverNumber is not null")


def _sample_rows(samples: DataFrame) -> DataFrame:
    return samples.select(
        *CAR_KEY, F.lit(False).alias("is_lap"), F.col("SessionTime").alias("at"), nan_to_null("Speed").alias("speed"),
        F.col("Throttle").alias("throttle"), F.col("Brake").alias("brake"), F.col("DRS").isin(*DRS_OPEN).alias("open"),
    )


def stream_lap_telemetry(
    laps: DataFrame, samples: DataFrame, out_path: str, checkpoint: str, lateness_s: float | None = None, available_now: bool = True
) -> StreamingQuery:
    """Keep a table of lap summaries current while both streams run.

    After all rows have come it equals the batch summary, for every car whose rows were no
    later than ``lateness_s``.  Read it with :func:`read_lap_telemetry`.
    """
    both = _lap_rows(laps).unionByName(_sample_rows(samples), allowMissingColumns=True)
    # Whole numbers stay exact in pandas only without nulls.
    both = both.fillna(0, ["number", "row", "start", "end", "at"]).fillna(False, ["brake", "open"])
    lateness = None if lateness_s is None else int(lateness_s * 1e9)
    updated = both.groupBy(*CAR_KEY).applyInPandasWithState(
        partial(_update, lateness=lateness), _SUMMARY, _STATE, "update", GroupStateTimeout.NoTimeout
    )
    writer = updated.writeStream.outputMode("update").foreachBatch(TableUpserter(out_path, [*CAR_KEY, "LapNumber"]))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_lap_telemetry(spark: SparkSession, path: str) -> DataFrame:
    """Laps that have samples by now."""
    found = read_or_none(spark, path)
    if found is None:
        return spark.createDataFrame([], _SUMMARY)
    kinds = {"series": "string", "season": "long", "round_number": "long"}
    found = found.withColumns({c: F.col(c).cast(kind) for c, kind in kinds.items()})
    return found.where("samples > 0").select(*CAR_KEY, "LapNumber", "samples", "max_speed", "mean_speed", "full_throttle_share", "brake_share", "drs_open_share")
