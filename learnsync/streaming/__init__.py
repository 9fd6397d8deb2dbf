"""The sync's recurring work as Structured Streaming queries over landed files.

Each query reads a landing folder (or a file glob) with ``readStream``; the streaming
checkpoint decides which files are new, so late files are never lost to a time filter.
Results are written per micro-batch under the batch id, which makes a replayed micro-batch
overwrite its own output instead of adding to it.
"""

from learnsync.streaming.acks import stream_ack_merge
from learnsync.streaming.learners import stream_learner_changes
from learnsync.streaming.sync import stream_sync
from learnsync.streaming.timeline import stream_timeline_completers

__all__ = ["stream_ack_merge", "stream_learner_changes", "stream_sync", "stream_timeline_completers"]
