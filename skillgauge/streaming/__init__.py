"""Incremental jobs on Structured Streaming: new landing files into Bronze, new Bronze
rows into Silver and dead letters, and running skill counts over new Silver rows.

Progress is kept in a checkpoint folder, so a stopped job resumes where it left off.
Micro-batch writes are idempotent (an anti-join on already loaded paths, or one output
folder per batch id that a replayed batch overwrites), so a batch that is replayed
after a failure adds nothing twice."""
