"""DataFrame -> DataFrame operators; each runs as native Spark expressions and shuffles."""
