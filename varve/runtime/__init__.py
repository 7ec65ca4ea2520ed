"""What every job needs from its surroundings: storage, scratch space, sessions and threads."""
