"""Joining path components for local folders and URI-style locations alike."""

from __future__ import annotations

import os


def join_path(base: str, *names: str) -> str:
    """``base/name/...``; URIs (``s3a://``, ``hdfs://``) always use ``/``."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *names])
    return os.path.join(base, *names)
