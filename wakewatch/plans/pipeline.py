"""The whole job as composable steps: clean, detect, verify.

Order is part of the meaning: row rules, then GPS jumps, then stationary vessels,
then thinning to one ping per vessel-minute for the proximity search.
Verification and track excerpts read the cleaned pings at full resolution.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wakewatch.config import DEFAULT, Config
from wakewatch.operators import encounters as enc
from wakewatch.operators import events as ev
from wakewatch.operators import tracks as tr
from wakewatch.workspace import materialize


def clean(pings: DataFrame, config: Config = DEFAULT, scope: Sequence[str] = ()) -> DataFrame:
    """Cleaned tracks (the set P detection and verification read)."""
    return tr.clean_tracks(pings, scope, config)


def detect(cleaned: DataFrame, config: Config = DEFAULT, scope: Sequence[str] = (),
           limit_m: float | None = None) -> DataFrame:
    """Closest-approach events: per vessel pair, its closest per-minute encounter.

    The per-minute pings are written once: both sides of the proximity join read
    them, and they are far smaller than the cleaned pings they come from."""
    return detect_per_minute(tr.downsample(cleaned, scope, config), config, scope, limit_m)


def detect_per_minute(per_minute: DataFrame, config: Config = DEFAULT, scope: Sequence[str] = (),
                      limit_m: float | None = None) -> DataFrame:
    """``detect`` for tracks already thinned to one ping per vessel-minute."""
    close = enc.close_encounters(materialize(per_minute), scope, config, limit_m=limit_m)
    return enc.closest_approach(close, scope)


@dataclass
class Outcome:
    """``pings`` are free of GPS jumps and still hold stationary vessels, which no event has."""

    pings: DataFrame
    events: DataFrame
    ranked: DataFrame


def find_suspected_collisions(pings: DataFrame, config: Config = DEFAULT, scope: Sequence[str] = (),
                              staging: str | None = None) -> Outcome:
    """Cleans ``pings``, detects closest-approach events and keeps those after
    which at least one vessel never moved again, ranked by distance.

    The jump-free pings are written once (to ``staging`` when given, else to a folder
    of this run), and detection, verification and excerpts all read them. Stationary
    vessels are left out of the thinned tracks, so they are in no event. The
    events are materialised too, since verification and ranking both read them.
    """
    kept = tr.jump_free(pings, scope, config, staging)
    per_minute = tr.of_moving_vessels(tr.downsample(kept, scope, config), kept, scope, config)
    events = materialize(detect_per_minute(per_minute, config, scope))
    return Outcome(kept, events, ev.suspected_collisions(events, kept, scope))
