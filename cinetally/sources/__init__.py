"""Readers and writers. Every path may be a plain path or any URI that Spark can resolve."""
