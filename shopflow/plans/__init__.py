"""Jobs: each reads the tables in a data folder, runs a model or report and returns a DataFrame.

A data folder holds the export (`raw_events`), the intraday deliveries (`intraday_lines`)
and the sessions written by an earlier run (`session_store`), one Parquet table each.
Jobs that store their output write it under the shared scratch root (see
`shopflow.sources.tables.scratch_root`) unless given an explicit table path.
"""
