"""Incremental jobs: streams over landed files and feed messages that survive restarts.

Progress lives in Structured Streaming checkpoints under the shared working
folder. Upserted tables are split into key buckets; a micro-batch rewrites
only the buckets it touches as a new version with a manifest and a commit
record (see `versions`), so a re-run micro-batch overwrites its own version
instead of applying twice.
"""
