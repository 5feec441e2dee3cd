"""Pit strategy: pit stop time loss, tyre degradation and the fastest one-stop strategy."""
