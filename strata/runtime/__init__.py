"""What every job needs from the cluster: a session, size checks, files and scratch space."""
