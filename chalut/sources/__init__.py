"""Sources and sinks: declared schemas, raw readers, stored layers, exports."""
