"""What jobs need from the cluster: a session, shared folders, size checks and threads."""
