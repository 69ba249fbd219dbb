"""DataFrame -> DataFrame operators over readings and aligned frames."""
