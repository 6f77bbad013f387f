"""Runnable jobs: each reads a folder of Parquet tables and returns its
result as a DataFrame (writing tables or files on the way where the job's
purpose is to store something)."""
