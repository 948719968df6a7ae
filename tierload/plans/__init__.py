"""Load hops (file -> history -> raw/error -> refined) and runnable jobs."""
