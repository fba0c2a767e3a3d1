"""Runtime utilities used by every job: settings, shared storage and skew handling."""
