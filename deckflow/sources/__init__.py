"""Readers and writers: catalog tables, dated snapshots, the serving table and paged feeds."""
