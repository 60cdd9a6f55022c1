FROM $device_versions
