"""Structured Streaming jobs.

All of them use ``foreachBatch``. Each micro-batch (epoch) writes its outputs to a fresh
attempt folder and then commits the attempt (``quarry.sources.storage``); readers use only
committed attempts. An epoch run again after a failure writes a new attempt whose commit
supersedes the old one, so nothing is deleted and nothing is counted twice. The stream's
checkpoint records which input files were taken, so a restart continues after the last
completed micro-batch and a rerun without new input changes nothing.
"""
