"""Release pipeline operators, each applied to a table of directories, files or archives."""
