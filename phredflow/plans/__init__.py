"""Jobs over a folder of input tables: each takes (spark, tables_dir) and returns a DataFrame.

tables_dir holds one Parquet table per name: read_messages, fastq_files,
serving_cells, read_manifest, motif_panels. Jobs that write (lakes, archives,
snapshots, streams) put their output in a fresh folder under the session's
shared checkpoint directory and return what they wrote, read back.
"""
