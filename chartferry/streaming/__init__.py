"""Streaming jobs that read a table as a file stream and incrementally update a stored result.

Hospital feeds resend rows and deliver them months late, and none may be dropped, so these jobs do
not use watermarks. State is persisted in tables rather than in an unbounded state store. Each job
keeps its checkpoint and tables together in ``out_dir`` and resumes from the checkpoint when
restarted with the same folder.
"""
