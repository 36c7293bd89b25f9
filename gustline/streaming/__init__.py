"""Structured Streaming jobs that share the batch jobs' interface and operators.

Each job processes files as they arrive in its input table and stores its checkpoint in `out_dir`.
Restarting with the same `out_dir` resumes from that checkpoint. By default, a job processes all
available files and returns its stored result; with `streaming.interval`, it runs until stopped.
"""
