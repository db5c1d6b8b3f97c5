"""Lazy DataFrame operators: ingest, tracks, encounters, events, reports, profiles."""
