"""Readers and writers: export shards, stored models and the sessions store."""

from shopflow.sources.export import read_raw_events, read_event_shards, read_session_store
from shopflow.sources.stored import read_stored, replace_partitions
from shopflow.sources.tables import (
    write_model,
    overwrite_partitions,
    scratch_root,
    new_scratch_dir,
)

__all__ = [
    "read_raw_events",
    "read_event_shards",
    "read_session_store",
    "read_stored",
    "replace_partitions",
    "write_model",
    "overwrite_partitions",
    "scratch_root",
    "new_scratch_dir",
]
