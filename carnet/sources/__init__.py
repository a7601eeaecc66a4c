"""Sources and sinks: landed line tables, file-name manifests, base tables and writers."""
