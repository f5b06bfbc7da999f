"""Structured Streaming versions of the jobs: same results, computed as data arrives.

Every query keeps its progress in a checkpoint folder, so a restart resumes
where it stopped without losing or repeating input. Results land in a sink
folder; the final result once all input has arrived equals the batch job's.
"""
