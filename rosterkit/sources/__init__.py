"""Readers and writers: the extract and its feeds, typed staging with a
quarantine, delivery-by-delivery appends, and all-or-nothing table publishing."""
