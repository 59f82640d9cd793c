"""Readers and writers: input tables, review folders, stages and stores."""
