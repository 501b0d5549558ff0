"""Ready-made jobs that read tables, run map and reduce plans and write stores or text."""
