"""Output writers. Writes are atomic, and rerunning a write overwrites its previous output."""
