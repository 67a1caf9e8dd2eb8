"""Telemere: ingest, audit and analyse sensor readings with Spark."""

from telemere.session import build_session
from telemere.sources.landing import LandingFolder
from telemere.sources.log import ArchivedLog, KafkaLog, StartOffsets
from telemere.streaming.runner import Run
from telemere.tables import Table

__all__ = [
    "ArchivedLog",
    "KafkaLog",
    "LandingFolder",
    "Run",
    "StartOffsets",
    "Table",
    "build_session",
]
