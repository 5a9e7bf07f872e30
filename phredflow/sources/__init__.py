"""Sources and sinks: the message bus, landed FASTQ files, the lake and the serving table."""
