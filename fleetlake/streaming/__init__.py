"""Structured Streaming jobs: landing the feeds, windows, de-duplication, joins and state.

Every job runs with a checkpoint under the shared checkpoint folder, so a restart (or a
lost executor) resumes where the last committed micro-batch ended.
"""
