"""Result storage: shared scratch space and atomically published folders."""
