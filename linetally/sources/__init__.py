"""Line sources (tables, text files, streams) and atomic text/table sinks."""
