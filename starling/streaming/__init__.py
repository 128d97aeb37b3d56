"""Structured Streaming jobs: continuous CSV landing and running counts.

Every job keeps its progress and its de-duplication state in a checkpoint
folder, so it can be stopped and restarted at any point without losing or
repeating a line; state lives in the RocksDB state store, so it may exceed
executor memory.
"""
