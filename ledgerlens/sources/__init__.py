"""Readers and writers: table folders, the landing area, JSON-RPC sending and replay, JDBC, the shared work folder."""
