"""Readers: stored tables, folders of export files, stored run output, quoted CSV."""
