"""Jobs that write outputs.

Each takes a SparkSession, a :data:`billwright.sources.inputs.InputSource` and an ``output`` folder,
and returns its main result. Without ``output`` it writes to a new folder in shared scratch space.
Rerunning a job with the same folder overwrites its outputs atomically.
"""
