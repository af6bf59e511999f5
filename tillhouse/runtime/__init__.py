"""What every job needs from its application: a session, concurrent actions and scratch space."""
