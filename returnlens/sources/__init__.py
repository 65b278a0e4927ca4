"""Readers: landed tables, topic records and API payloads."""
