"""Checkpointed streaming into landing tables, with no data loss or duplicates on restart."""
