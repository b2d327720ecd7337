"""Jobs that stream a recorded topic into the lake's layers and return the stored rows."""
