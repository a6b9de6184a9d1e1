from nthwise.cli import main

main()
