"""wakewatch: Spark jobs that clean ship position reports (AIS) and find vessels
that came close in space and time, separating near misses from suspected
collisions.

Operators are lazy ``DataFrame -> DataFrame`` functions in
:mod:`wakewatch.operators`; whole jobs taking a session and a table folder live
in :mod:`wakewatch.plans`; continuously running versions in
:mod:`wakewatch.streaming`.
"""

from wakewatch.config import DEFAULT, Config

__all__ = ["Config", "DEFAULT"]
