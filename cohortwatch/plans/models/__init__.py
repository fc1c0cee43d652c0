"""Models for discontinuation risk, event seriousness, term autocoding and subject clustering."""
