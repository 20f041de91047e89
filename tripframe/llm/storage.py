"""Intermediate tables in the folder that all executors share."""

from tripframe.sources.intermediate import saved, shared_folder

__all__ = ["saved", "shared_folder"]
