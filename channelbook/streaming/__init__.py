"""Structured Streaming jobs that update result tables as new files arrive.

Data can arrive weeks late and no row may be dropped, so no job sets a watermark. Each job stores
its checkpoint next to its result and resumes when restarted with the same output folder.
"""
