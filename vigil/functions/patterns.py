"""Line formats and tag rules of the log pipeline.

The two patterns are the Java regular expressions for the common forms of an
Apache error-log line and an ISO-8601 syslog line. They are searched, not
anchored: the first match anywhere in the line counts. '.' matches no line
break and \\d, \\w are ASCII, which is Java's default.
"""

# Apache error log: [Wkd Mon dd hh:mm:ss[.ffffff] yyyy] [module:severity] [pid P:tid T] message
APACHE_ERROR_PATTERN = (
    r"\[(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2}) (\d{1,2}) (\d{1,2}:\d{2}:\d{2}(?:\.\d+)?) (\d{4})\] "
    r"\[(.*?):(\w+)\] \[pid (\d+):tid (\d+)\] (.*)"
)

# Capture groups of APACHE_ERROR_PATTERN, in order.
APACHE_ERROR_FIELDS = (
    "day", "month", "monthday", "time", "year",
    "module", "severity", "pid", "tid", "error_message",
)

# ISO-8601 syslog: timestamp hostname program[pid]: message
SYSLOG_PATTERN = (
    r"(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:?\d{2})?) "
    r"([0-9A-Za-z][0-9A-Za-z.-]*) (\w+)(?:\[([1-9]\d*)\])?: (.*)"
)

# Capture groups of SYSLOG_PATTERN, in order.
SYSLOG_FIELDS = ("syslog_timestamp", "hostname", "program", "pid", "syslog_message")

# Apache severities tagged critical; 'emerg' and 'alert' are deliberately not in the list.
CRITICAL_SEVERITIES = ("error", "crit")

# Case-sensitive substrings that mark a syslog message as an error.
SYSLOG_ERROR_WORDS = ("error", "Error", "ERROR", "failed", "Failed")

TAG_APACHE_CRITICAL = "apache_critical"
TAG_SYSLOG_ERROR = "syslog_error"
TAG_PARSE_FAILED = "grok_parse_failed"

# English month abbreviations as Apache writes them, January first.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
